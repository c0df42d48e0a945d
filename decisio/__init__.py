"""Decision analytics on Spark DataFrames.

Discount-budget allocation, nested documents from parallel arrays, Analytic
Hierarchy Process ranking, uplift and propensity modelling, and per-series
stationarity, cointegration and Granger-causality tests, all expressed as
DataFrame-to-DataFrame operators that Spark plans and distributes.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python workers.

    Grouped pandas passes run functions from this package on executors; with
    by-value pickling the executors need only NumPy, pandas and PySpark, not an
    installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
