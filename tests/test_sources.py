import os

from pyspark.sql import functions as F

from decisio.sources.ingest import load_clean_experiment, load_clean_experiment_csv
from decisio.sources.tables import read_csv, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_experiment_csv_round_trip(spark, odd_root, scratch_dir):
    path = os.path.join(scratch_dir, "experiment_csv")
    # The writer keeps milliseconds by default; enrolment times carry microseconds.
    read_table(spark, odd_root, "experiment").write.option("header", True).option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path)
    assert _rows(load_clean_experiment_csv(spark, path)) == _rows(load_clean_experiment(spark, odd_root))


def test_csv_without_schema_infers_types(spark, small_root, scratch_dir):
    path = os.path.join(scratch_dir, "lineitem_csv")
    li = read_table(spark, small_root, "lineitem").select("l_orderkey", "l_quantity", "l_returnflag")
    li.write.option("header", True).csv(path)
    back = read_csv(spark, path)
    types = dict(back.dtypes)
    assert types["l_orderkey"] in ("int", "bigint") and types["l_quantity"] == "double"
    assert back.count() == li.count()
    assert back.agg(F.sum("l_quantity")).first()[0] == li.agg(F.sum("l_quantity")).first()[0]
