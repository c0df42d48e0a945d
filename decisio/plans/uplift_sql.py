"""Reference SQL (DuckDB dialect) for the experiment jobs that SQL can state exactly."""

# NaN test that also holds on DuckDB 2.0 parquet input, where isnan() can miss NaN.
def _is_nan(c: str) -> str:
    return f"lower(CAST({c} AS VARCHAR)) = 'nan'"


_FEATURES_OK = " AND ".join(
    ["segment IS NOT NULL"] + [f"f{i:02d} IS NOT NULL AND NOT {_is_nan(f'f{i:02d}')}" for i in range(1, 11)]
)

# One valid row per customer.
EXPERIMENT_INGEST = f"""
SELECT DISTINCT ON (id) *
FROM experiment
WHERE treatment IN (0, 1) AND label IN (0, 1) AND {_FEATURES_OK}
"""

# Rows unfit for modelling, with the first failing check.
EXPERIMENT_QUARANTINE = f"""
SELECT * FROM (
  SELECT *, CASE WHEN treatment IS NULL OR treatment NOT IN (0, 1) THEN 'invalid_treatment'
                 WHEN label IS NULL OR label NOT IN (0, 1) THEN 'invalid_label'
                 WHEN NOT ({_FEATURES_OK}) THEN 'missing_feature' END AS reason
  FROM experiment
) WHERE reason IS NOT NULL
"""

# N / rows per label over the valid rows of both arms.
EXPERIMENT_CLASS_WEIGHTS = f"""
WITH c AS (SELECT label, COUNT(*) AS rows FROM ({EXPERIMENT_INGEST}) GROUP BY label)
SELECT CAST(label AS INTEGER) AS label, CAST(rows AS BIGINT) AS rows,
  CAST((SELECT SUM(rows) FROM c) AS DOUBLE) / CAST(rows AS DOUBLE) AS weight
FROM c
"""


def _unit(tag: str, key: str) -> str:
    """First 8 hex digits of md5(tag || ':' || key) over 2^32."""
    return (f"CAST(CAST(('0x' || substr(md5('{tag}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) AS DOUBLE)"
            " / CAST(4294967296 AS DOUBLE)")


# Seeded-hash 80/20 split of every valid customer.
EXPERIMENT_SPLIT = f"""
SELECT id, CAST(treatment AS INTEGER) AS arm,
  CASE WHEN {_unit('42', 'id')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM ({EXPERIMENT_INGEST})
"""

# Exact AUC of the prior score per arm, ties counted half.
SCORE_AUC = f"""
WITH s AS (
  SELECT CAST(treatment AS INTEGER) AS arm, label, prior_score FROM ({EXPERIMENT_INGEST})
  WHERE prior_score IS NOT NULL AND NOT {_is_nan('prior_score')}
),
g AS (
  SELECT arm, prior_score, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
    SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
  FROM s GROUP BY arm, prior_score
),
c AS (SELECT *, SUM(neg) OVER (PARTITION BY arm ORDER BY prior_score DESC) AS neg_ge FROM g),
t AS (SELECT arm, SUM(pos) AS p, SUM(neg) AS n FROM g GROUP BY arm)
SELECT arm, CAST(t.p AS BIGINT) AS positives, CAST(t.n AS BIGINT) AS negatives,
  CASE WHEN t.p > 0 AND t.n > 0 THEN
    CAST(SUM(c.pos * (t.n - c.neg_ge + 0.5 * c.neg)) AS DOUBLE) / (CAST(t.p AS DOUBLE) * CAST(t.n AS DOUBLE)) END AS auc
FROM c JOIN t USING (arm) GROUP BY arm, t.p, t.n
"""


def _rates(source: str, group: str) -> str:
    return f"""
SELECT {group},
  CAST(SUM(CASE WHEN treatment = 1 THEN 1 ELSE 0 END) AS BIGINT) AS treated_rows,
  CAST(SUM(CASE WHEN treatment = 0 THEN 1 ELSE 0 END) AS BIGINT) AS control_rows,
  AVG(CASE WHEN treatment = 1 THEN label END) AS treated_rate,
  AVG(CASE WHEN treatment = 0 THEN label END) AS control_rate,
  AVG(CASE WHEN treatment = 1 THEN label END) - AVG(CASE WHEN treatment = 0 THEN label END) AS uplift
FROM ({source}) GROUP BY {group}
"""


SEGMENT_UPLIFT_RATES = _rates(
    "SELECT DISTINCT ON (id) * FROM experiment WHERE treatment IN (0, 1) AND label IN (0, 1) AND segment IS NOT NULL",
    "segment",
)
