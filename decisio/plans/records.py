"""Jobs over list rows stored as parallel arrays, and nested document export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.operators import records as R
from decisio.sources.storage import new_run_id, read_latest, save_run, shared_folder, write_run
from decisio.sources.tables import read_table

LIST_FIELDS = ["col_a", "col_b", "col_c"]
LIST_KEYS = ["doc_id", "list_name", "row_no"]
HEADER_ATTRIBUTES = ["doc_id", "attr1", "attr2", "doc_type"]


def arrays_to_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per position of every list row, fields named after their columns."""
    return R.arrays_to_records(read_table(spark, root, "doc_lists"), LIST_FIELDS, keep=LIST_KEYS)


def ragged_array_rows(spark: SparkSession, root: str) -> DataFrame:
    """List rows with a NULL array or non-empty arrays of different lengths."""
    return R.ragged_rows(read_table(spark, root, "doc_lists"), LIST_FIELDS, LIST_KEYS)


def _lists_with_header(spark: SparkSession, root: str):
    headers = read_table(spark, root, "doc_headers")
    lists = read_table(spark, root, "doc_lists").dropDuplicates(LIST_KEYS)
    known = headers.select("doc_id")
    return headers, lists.join(known, "doc_id", "left_semi"), lists.join(known, "doc_id", "left_anti")


def document_export(spark: SparkSession, root: str) -> DataFrame:
    """One nested JSON document per header: attributes plus every named list's records."""
    headers, lists, _ = _lists_with_header(spark, root)
    named = R.list_records(lists, LIST_FIELDS, "doc_id", "list_name", "row_no")
    return R.nest_documents(headers, named, "doc_id", HEADER_ATTRIBUTES)


def run_document_export(spark: SparkSession, root: str, out: str) -> None:
    """Batch job: orphan list rows to ``<out>/quarantine``, documents as JSON lines to ``<out>/documents``.

    Each call writes new run folders; readers take the newest finished one.
    """
    run = new_run_id()
    headers, lists, orphans = _lists_with_header(spark, root)
    save_run(orphans.withColumn("reason", F.lit("no_header")), f"{out}/quarantine", run)
    named = R.list_records(lists, LIST_FIELDS, "doc_id", "list_name", "row_no")
    docs = R.nest_documents(headers, named, "doc_id", HEADER_ATTRIBUTES)
    write_run(docs.select("document"), f"{out}/documents", run, fmt="text")


def read_exported_documents(spark: SparkSession, out: str) -> DataFrame:
    """All list records of the newest export under ``out``, as a receiver of the files reads them."""
    lines = read_latest(spark, f"{out}/documents", fmt="text")
    return R.documents_to_records(lines, "value", {"doc_id": "long", "doc_type": "string"}, LIST_FIELDS)


def document_import(spark: SparkSession, root: str) -> DataFrame:
    """Export the documents to a new folder of the shared storage and read them back as flat records."""
    out = f"{shared_folder(spark)}/document_export/{new_run_id()}"
    run_document_export(spark, root, out)
    return read_exported_documents(spark, out)


def conversation_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each conversation's turns as parallel role/text arrays, zipped back into one JSON document."""
    conv = read_table(spark, root, "conversations")
    arrays = R.parallel_arrays(conv, "conv_id", [F.col("turn"), F.col("role"), F.col("text")], ["role", "text"])
    turns = R.zipped(["role", "text"])
    return arrays.select(
        "conv_id",
        F.to_json(F.struct(F.col("conv_id"), turns.alias("turns")), R.JSON_OPTIONS).alias("document"),
    )
