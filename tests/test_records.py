import json
from collections import defaultdict

import pytest

from decisio.operators import records as R
from decisio.plans import records as P
from decisio.plans import records_sql as S
from decisio.sources.storage import read_latest
from tests.compare import assert_same, duck

AB = "a array<string>, b array<string>"


def records(spark, rows, schema=AB):
    df = spark.createDataFrame(rows, schema)
    out = R.arrays_to_records(df, df.columns)
    return [tuple(r[c] for c in df.columns) for r in out.orderBy("pos").collect()]


def test_two_rows_in_order(spark):
    df = spark.createDataFrame([(1, ["A1", "A2"], ["B1", "B2"]), (2, ["A3", "A4"], ["B3", "B4"])],
                               "k int, " + AB)
    out = R.arrays_to_records(df, ["a", "b"], keep=["k"]).orderBy("k", "pos").collect()
    assert [(r.a, r.b) for r in out] == [("A1", "B1"), ("A2", "B2"), ("A3", "B3"), ("A4", "B4")]


def test_non_array_column_rejected(spark):
    df = spark.createDataFrame([(1, ["B1", "B2"])], "a int, b array<string>")
    with pytest.raises(ValueError):
        R.arrays_to_records(df, ["a", "b"])


def test_null_elements_kept(spark):
    df = spark.createDataFrame([(1, ["A1", None], ["B1", "B2"]), (2, ["A3", "A4"], [None, "B4"])], "k int, " + AB)
    out = R.arrays_to_records(df, ["a", "b"], keep=["k"]).orderBy("k", "pos").collect()
    assert [(r.a, r.b) for r in out] == [("A1", "B1"), (None, "B2"), ("A3", None), ("A4", "B4")]


def test_single_row(spark):
    assert records(spark, [(["A1", "A2"], ["B1", "B2"])]) == [("A1", "B1"), ("A2", "B2")]


def test_ragged_and_empty(spark):
    assert records(spark, [(["A1", "A2"], ["B1"])]) == [("A1", "B1"), ("A2", None)]
    assert records(spark, [([], ["B1"])]) == [(None, "B1")]
    assert records(spark, [(None, ["B1"])]) == []
    assert records(spark, [([], [])]) == []


def test_other_element_types_accepted(spark):
    assert records(spark, [([1, 2], ["x", "y"])], "a array<int>, b array<string>") == [(1, "x"), (2, "y")]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("name,query,sql", [
    ("arrays_to_records", P.arrays_to_records, S.ARRAYS_TO_RECORDS),
    ("ragged_array_rows", P.ragged_array_rows, S.RAGGED_ARRAY_ROWS),
])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


def expected_documents(root):
    con = duck(root)
    headers = con.execute("SELECT doc_id, attr1, attr2, doc_type FROM doc_headers").fetchall()
    lists = con.execute(
        "SELECT DISTINCT ON (doc_id, list_name, row_no) doc_id, list_name, row_no, col_a, col_b, col_c FROM doc_lists"
    ).fetchall()
    per = defaultdict(lambda: defaultdict(list))
    for doc_id, name, row_no, a, b, c in lists:
        per[doc_id][name].append((row_no, a, b, c))
    docs = {}
    for doc_id, attr1, attr2, doc_type in headers:
        doc = {"doc_id": doc_id, "attr1": attr1, "attr2": attr2, "doc_type": doc_type}
        for name, rows in per.get(doc_id, {}).items():
            recs = []
            for _, a, b, c in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
                if a is None or b is None or c is None:
                    continue
                n = max(len(a), len(b), len(c))
                for i in range(n):
                    recs.append({
                        "col_a": a[i] if i < len(a) else None,
                        "col_b": b[i] if i < len(b) else None,
                        "col_c": c[i] if i < len(c) else None,
                    })
            doc[name] = recs
        docs[doc_id] = doc
    return docs


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_document_export_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.doc_id: json.loads(r.document) for r in P.document_export(spark, root).collect()}
    assert got == expected_documents(root)


def test_document_export_job_writes_json_lines(spark, small_root, scratch_dir):
    P.run_document_export(spark, small_root, scratch_dir)
    lines = read_latest(spark, f"{scratch_dir}/documents", "text").collect()
    assert len(lines) == len(expected_documents(small_root))
    P.run_document_export(spark, small_root, scratch_dir)
    assert read_latest(spark, f"{scratch_dir}/documents", "text").count() == len(lines)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_conversation_documents(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duck(root).execute("SELECT conv_id, turn, role, text FROM conversations").fetchall()
    per = defaultdict(list)
    for conv_id, turn, role, text in rows:
        per[conv_id].append((turn, role, text))

    def k(r):
        return tuple((v is not None, v) for v in r)

    want = {c: {"conv_id": c, "turns": [{"role": r, "text": t} for _, r, t in sorted(v, key=k)]}
            for c, v in per.items()}
    got = {r.conv_id: json.loads(r.document) for r in P.conversation_documents(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_exported_documents_come_back_as_records(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(P.document_import(spark, root), duck(root), S.DOCUMENT_IMPORT)


def test_lists_of_any_name_are_read(spark):
    lists = {"items": [{"a": "1", "b": None}], "Items": [{"a": " x\ny "}], "a.b[0] '\"$": [{"a": "é", "b": "[2]"}], "none": []}
    lines = [json.dumps({"id": 5, "kind": "[no list]"} | lists), json.dumps({"id": 6, "kind": None})]
    docs = spark.createDataFrame([(line,) for line in lines], "value string")
    got = sorted(map(tuple, R.documents_to_records(docs, "value", {"id": "long", "kind": "string"}, ["a", "b"]).collect()))
    assert got == sorted([(5, "[no list]", "items", 1, "1", None), (5, "[no list]", "Items", 1, " x\ny ", None),
                          (5, "[no list]", "a.b[0] '\"$", 1, "é", "[2]")])
