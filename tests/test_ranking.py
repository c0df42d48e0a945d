import math
from collections import defaultdict

import numpy as np
import pytest
from decisio.plans import ranking as P
from decisio.plans import ranking_sql as S
from decisio.sources.tables import CRITERIA
from tests.compare import assert_same, duck

STANDARD = [
    ("m", "root", "cost", "quality", 1.2), ("m", "root", "cost", "lead_time", 1.4),
    ("m", "root", "quality", "lead_time", 1.0),
    ("m", "root/quality", "product", "service", 1.0), ("m", "root/quality", "product", "documentation", 1.5),
    ("m", "root/quality", "service", "documentation", 1.4),
    ("m", "root/lead_time", "lead_time", "flexibility", 2.0),
]
JSCHEMA = "model_id string, parent_path string, a string, b string, ratio double"


@pytest.fixture(scope="module")
def tree(spark, small_root):
    return spark.read.parquet(f"{small_root}/criteria_tree.parquet")


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("name,query,sql", [
    ("ahp_judgment_check", P.ahp_judgment_check, S.AHP_JUDGMENT_CHECK),
    ("criteria_normalize", P.criteria_normalize, S.CRITERIA_NORMALIZE),
    ("supplier_ahp_ranking", P.supplier_ahp_ranking, S.SUPPLIER_AHP_RANKING),
])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)


def brute_force(root):
    """Plain-Python AHP over the raw tables: statuses from SQL, everything else by hand."""
    con = duck(root)
    status = {(m, p): s for m, p, _, _, s in con.execute(S.AHP_JUDGMENT_CHECK).fetchall()}
    tree = con.execute("SELECT node_path, parent_path, name FROM criteria_tree").fetchall()
    children = defaultdict(list)
    for node, parent, name in tree:
        if parent is not None:
            children[parent].append((node, name))
    judg = con.execute("SELECT DISTINCT model_id, parent_path, a, b, ratio FROM judgments").fetchall()
    models = {m for m, *_ in judg}
    pairs = defaultdict(dict)
    for m, p, a, b, r in judg:
        if status.get((m, p)) == "ok":
            lo, hi = min(a, b), max(a, b)
            pairs[(m, p)][(lo, hi)] = r if a == lo else 1 / r
    local = {}
    for m in models:
        for parent, kids in children.items():
            for node, name in kids:
                if len(kids) == 1:
                    local[(m, node)] = 1.0
                elif status.get((m, parent)) == "ok":
                    names = sorted(n for _, n in kids)
                    idx = {n: i for i, n in enumerate(names)}
                    a = np.ones((len(names), len(names)))
                    for (lo, hi), r in pairs[(m, parent)].items():
                        a[idx[lo], idx[hi]] = r
                        a[idx[hi], idx[lo]] = 1 / r
                    vals, vecs = np.linalg.eig(a)
                    v = np.abs(vecs[:, np.argmax(vals.real)].real)
                    local[(m, node)] = round(float(v[idx[name]] / v.sum()), 4)
                else:
                    local[(m, node)] = None
    parents = {p for _, p, _ in tree if p is not None}
    leaves = [(node, name) for node, parent, name in tree if node not in parents and parent is not None]
    glob = {}
    for m in models:
        for node, name in leaves:
            parts = node.split("/")
            ws = [local.get((m, "/".join(parts[:i]))) for i in range(2, len(parts) + 1)]
            glob[(m, name)] = None if any(w is None for w in ws) else math.prod(ws)
    alts = con.execute("SELECT alt_id, model_id, " + ", ".join(CRITERIA) + " FROM alternatives").fetchall()
    totals = defaultdict(lambda: [0] * 6)
    for _, m, *vals in alts:
        for i, v in enumerate(vals):
            totals[m][i] += v or 0
    scores = {}
    for alt, m, *vals in alts:
        weights = [glob.get((m, c)) for c in CRITERIA]
        if m not in models or any(w is None for w in weights):
            scores[alt] = (m, None)
            continue
        s = 0.0
        for i, v in enumerate(vals):
            if v is not None and totals[m][i] != 0:
                s += weights[i] * (v / totals[m][i])
        scores[alt] = (m, s)
    return scores


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_scores_ranks_and_top(spark, request, which):
    root = request.getfixturevalue(which)
    want = brute_force(root)
    got = {r.alt_id: r for r in P.ahp_ranking(spark, root).collect()}
    assert set(got) == set(want)
    by_model = defaultdict(list)
    for alt, (m, s) in want.items():
        g = got[alt].score
        assert (g is None) == (s is None), alt
        if s is not None:
            assert math.isclose(g, s, rel_tol=1e-9, abs_tol=1e-12)
            by_model[m].append((alt, g))
    for m, items in by_model.items():
        for alt, s in items:
            assert got[alt].rank == 1 + sum(1 for _, o in items if o > s)
    top = defaultdict(list)
    for r in P.ahp_top_alternatives(spark, root).collect():
        top[r.model_id].append((r.position, r.alt_id))
    for m, items in by_model.items():
        expect = [a for a, _ in sorted(items, key=lambda t: (-t[1], t[0]))[:5]]
        assert [a for _, a in sorted(top[m])] == expect


def test_rescale_laws(spark, small_root):
    maxed = P.ahp_max_rescale(spark, small_root)
    from pyspark.sql import functions as F

    peaks = maxed.groupBy("model_id").agg(F.max("score").alias("m")).where(F.col("m").isNotNull()).collect()
    assert peaks and all(abs(r.m - 1) < 1e-12 for r in peaks)
    logs = P.ahp_log_rescale(spark, small_root).where(F.col("score").isNotNull())
    assert logs.where(F.col("score") < 1 - 1e-12).count() == 0


def test_supplier_ranking(spark, small_root):
    rows = P.supplier_ahp_ranking(spark, small_root).collect()
    assert sorted(r.rank for r in rows)[0] == 1
    best = max(rows, key=lambda r: r.score)
    assert best.rank == 1


def test_group_of_one_ranks_as_itself(spark, small_root, scratch_dir):
    for name in ("alternatives", "criteria_tree"):
        spark.read.parquet(f"{small_root}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    full = spark.createDataFrame(STANDARD, JSCHEMA).selectExpr("*", "TIMESTAMP_NTZ'2026-01-01' AS judged_at")
    (model,) = spark.read.parquet(f"{small_root}/alternatives.parquet").select("model_id").limit(1).collect()[0]
    full.selectExpr(f"'{model}' AS model_id", "parent_path", "a", "b", "ratio", "judged_at").write.parquet(f"{scratch_dir}/judgments.parquet")
    rows = P.ahp_group_ranking(spark, scratch_dir).collect()
    own = [r for r in rows if r.model_id == model]
    assert own and all(r.group_rank == r.own_rank for r in own)
    assert all(r.group_rank is not None and r.own_rank is None for r in rows if r.model_id != model)
