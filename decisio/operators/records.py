"""Parallel arrays to records, and records nested into JSON documents.

A list row stores its fields as parallel arrays: element i of every field
column is record i. ``arrays_zip`` turns them into one array of structs named
after the columns; shorter arrays are padded with NULL, a NULL array makes the
row give no records, and all-empty arrays give none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {"ignoreNullFields": "false"}


def check_array_columns(df: DataFrame, fields: Sequence[str]) -> None:
    """Raise ``ValueError`` unless every field column is an array (any element type)."""
    bad = [f for f in fields if not isinstance(df.schema[f].dataType, T.ArrayType)]
    if bad:
        raise ValueError(f"field columns must be arrays; not arrays: {', '.join(bad)}")


def zipped(fields: Sequence[str]) -> Column:
    """Array of records, one struct per position, fields named after the columns."""
    return F.arrays_zip(*[F.col(f) for f in fields])


def arrays_to_records(df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per record: the ``keep`` columns, ``pos`` (1-based) and one column per field.

    Every input row counts, repeats included; strings are kept byte for byte.
    """
    check_array_columns(df, fields)
    exploded = df.select(*keep, F.posexplode(zipped(fields)).alias("__pos", "__rec"))
    return exploded.select(
        *keep, (F.col("__pos") + 1).cast("int").alias("pos"), *[F.col("__rec." + f).alias(f) for f in fields]
    )


def ragged_rows(df: DataFrame, fields: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Distinct list rows whose arrays do not line up, with the issue and lengths.

    ``null_array`` when any field array is NULL; otherwise ``unequal_length``
    when the non-empty arrays differ in length. Empty arrays are no issue.
    """
    check_array_columns(df, fields)
    rows = df.dropDuplicates()
    sizes = {f: F.when(F.col(f).isNotNull(), F.size(f)) for f in fields}
    non_empty = [F.when(sizes[f] > 0, sizes[f]) for f in fields]
    any_null = None
    for f in fields:
        cond = F.col(f).isNull()
        any_null = cond if any_null is None else any_null | cond
    issue = F.when(any_null, F.lit("null_array")).when(
        F.greatest(*non_empty) != F.least(*non_empty), F.lit("unequal_length")
    )
    out = rows.select(*keys, issue.alias("issue"), *[sizes[f].cast("int").alias("len_" + f.removeprefix("col_")) for f in fields])
    return out.where(F.col("issue").isNotNull())


def list_records(lists: DataFrame, fields: Sequence[str], doc_key: str, name: str, order: str) -> DataFrame:
    """One row per (document, list name): the list's records in ``order`` then position.

    Records stay nested per list row; rows are never exploded. A list whose
    rows give no records gets an empty array.
    """
    check_array_columns(lists, fields)
    per_row = lists.select(
        doc_key, name, order, F.coalesce(zipped(fields), F.array()).alias("__recs")
    )
    grouped = per_row.groupBy(doc_key, name).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col("__recs").alias("r")))).alias("__rows")
    )
    return grouped.select(doc_key, name, F.flatten(F.transform("__rows", lambda s: s["r"])).alias("records"))


def nest_documents(headers: DataFrame, lists: DataFrame, doc_key: str, attributes: Sequence[str],
                   name: str = "list_name") -> DataFrame:
    """One JSON document per header row: its attributes plus one member per named list.

    ``lists`` holds (doc_key, name, records). Members are named by the list
    name exactly; NULL attributes and fields are written as JSON null. The
    attribute object and the list object are rendered with ``to_json`` and
    joined into one object.
    """
    per_doc = lists.groupBy(doc_key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(name), F.col("records"))))).alias("__lists")
    )
    joined = headers.join(per_doc, on=doc_key, how="left")
    attrs = F.to_json(F.struct(*[F.col(a) for a in attributes]), JSON_OPTIONS)
    members = F.to_json(F.col("__lists"), JSON_OPTIONS)
    has_lists = F.col("__lists").isNotNull() & (F.size("__lists") > 0)
    document = F.when(
        has_lists,
        F.concat(F.expr("substring(__attrs, 1, length(__attrs) - 1)"), F.lit(","),
                 F.expr("substring(__members, 2)")),
    ).otherwise(F.col("__attrs"))
    return joined.select(doc_key, attrs.alias("__attrs"), members.alias("__members"), "__lists").select(
        doc_key, document.alias("document")
    )


def documents_to_records(documents: DataFrame, document: str, attributes: dict[str, str], fields: Sequence[str]) -> DataFrame:
    """One row per record in any list of any JSON document; the reverse of :func:`nest_documents`.

    Every member that holds an array is a list, whatever its name. ``attributes``
    maps scalar members to their types. Adds ``list_name``, ``position`` (from 1)
    and a string column per field. JSON null and missing fields are NULL.
    Documents without lists and empty lists give no rows.
    """
    parsed = documents.select(F.parse_json(document).alias("__doc"))
    named = parsed.select(*(F.variant_get("__doc", f"$.{name}", kind).alias(name) for name, kind in attributes.items()), "__doc")
    members = named.lateralJoin(parsed.sparkSession.tvf.variant_explode(F.col("__doc").outer()))
    lists = members.where(F.schema_of_variant("value").startswith("ARRAY"))
    record = ", ".join(f"{field}: string" for field in fields)
    records = F.variant_get("value", "$", f"array<struct<{record}>>")
    return lists.select(*attributes, F.col("key").alias("list_name"), F.posexplode(records).alias("__pos", "__rec")).select(
        *attributes, "list_name", (F.col("__pos") + 1).cast("long").alias("position"), *(F.col(f"__rec.{f}").alias(f) for f in fields))


def parallel_arrays(rows: DataFrame, key: str, order: Sequence[Column], fields: Sequence[str]) -> DataFrame:
    """Gather each key's rows into parallel field arrays, in ``order``."""
    sort_fields = [c.alias(f"__o{i}") for i, c in enumerate(order)]
    gathered = rows.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(*sort_fields, *[F.col(f) for f in fields]))).alias("__rows")
    )
    return gathered.select(key, *[F.transform("__rows", _field(f)).alias(f) for f in fields])


def _field(name: str):
    return lambda s: s[name]
