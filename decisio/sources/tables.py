"""Declared schemas and readers for the input tables.

Every table is read with its declared schema, so a scan never pays for schema
inference and a drifted file fails at read time instead of deep inside a job.
Tables live as ``<root>/<name>.parquet``; ``root`` may be any Hadoop URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

OFFER_LINES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("cluster1", T.IntegerType()),
    T.StructField("cluster2", T.IntegerType()),
    T.StructField("value", T.DecimalType(18, 2)),
    T.StructField("rate", T.DecimalType(9, 4)),
    T.StructField("listed_at", TS),
    T.StructField("loaded_at", TS),
])

OBSERVATIONS = T.StructType([
    T.StructField("series_key", T.StringType()),
    T.StructField("t", TS),
    T.StructField("y", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("loaded_at", TS),
])

FEATURES = ["segment"] + [f"f{i:02d}" for i in range(1, 11)]

EXPERIMENT = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("segment", T.IntegerType())]
    + [T.StructField(f"f{i:02d}", T.DoubleType()) for i in range(1, 11)]
    + [
        T.StructField("prior_score", T.DoubleType()),
        T.StructField("treatment", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("enrolled_at", TS),
    ]
)

DOC_HEADERS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("attr1", T.LongType()),
    T.StructField("attr2", T.LongType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("created_at", TS),
])

DOC_LISTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("col_a", T.ArrayType(T.StringType())),
    T.StructField("col_b", T.ArrayType(T.StringType())),
    T.StructField("col_c", T.ArrayType(T.StringType())),
])

CRITERIA_TREE = T.StructType([
    T.StructField("node_path", T.StringType()),
    T.StructField("parent_path", T.StringType()),
    T.StructField("name", T.StringType()),
])

JUDGMENTS = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("parent_path", T.StringType()),
    T.StructField("a", T.StringType()),
    T.StructField("b", T.StringType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("judged_at", TS),
])

CRITERIA = ["price", "product", "service", "documentation", "lead_time", "flexibility"]

ALTERNATIVES = T.StructType(
    [T.StructField("alt_id", T.LongType()), T.StructField("model_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in CRITERIA]
)

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", TS),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", TS),
    T.StructField("o_orderpriority", T.StringType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", TS),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "offer_lines": OFFER_LINES,
    "observations": OBSERVATIONS,
    "experiment": EXPERIMENT,
    "doc_headers": DOC_HEADERS,
    "doc_lists": DOC_LISTS,
    "criteria_tree": CRITERIA_TREE,
    "judgments": JUDGMENTS,
    "alternatives": ALTERNATIVES,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "events": EVENTS,
    "conversations": CONVERSATIONS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with a header row.

    With ``schema`` the read is a single pass; without it Spark infers types,
    which costs an extra pass over the data and should stay a convenience for
    exploration.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
