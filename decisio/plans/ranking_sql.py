"""Reference SQL (DuckDB dialect) for the AHP jobs that SQL can state exactly."""

# Status of every comparison set, first failing check wins.
AHP_JUDGMENT_CHECK = """
WITH nodes AS (
  SELECT parent_path AS node, CAST(COUNT(*) AS INTEGER) AS n_children, list(name) AS children
  FROM criteria_tree WHERE parent_path IS NOT NULL GROUP BY parent_path
),
j AS (SELECT DISTINCT * FROM judgments),
f AS (
  SELECT j.*, least(a, b) AS lo, greatest(a, b) AS hi,
    CASE WHEN a = least(a, b) THEN ratio ELSE 1.0 / ratio END AS r,
    NOT (coalesce(list_contains(children, a), false) AND coalesce(list_contains(children, b), false)) OR a = b
      AS bad_name,
    ratio IS NULL OR ratio <= 0 AS bad_ratio
  FROM j LEFT JOIN nodes ON nodes.node = j.parent_path
),
per_set AS (
  SELECT model_id, parent_path, COUNT(*) AS n_judgments, bool_or(bad_name) AS any_name, bool_or(bad_ratio) AS any_ratio
  FROM f GROUP BY model_id, parent_path
),
per_pair AS (
  SELECT model_id, parent_path, lo, hi, max(r) AS rmax, min(r) AS rmin
  FROM f WHERE NOT bad_name AND NOT bad_ratio GROUP BY ALL
),
pairs AS (
  SELECT model_id, parent_path, COUNT(*) AS n_pairs, bool_or(rmax - rmin > 1e-6 * rmax) AS contra
  FROM per_pair GROUP BY ALL
),
sets AS (
  SELECT model_id, parent_path FROM per_set
  UNION
  SELECT m.model_id, n.node FROM (SELECT DISTINCT model_id FROM judgments) m, nodes n WHERE n.n_children >= 2
)
SELECT s.model_id, s.parent_path, CAST(coalesce(n.n_children, 0) AS INTEGER) AS n_children,
  CAST(coalesce(p.n_judgments, 0) AS BIGINT) AS n_judgments,
  CASE WHEN coalesce(n.n_children, 0) < 2 THEN 'unknown_parent'
       WHEN coalesce(p.any_name, false) THEN 'unknown_name'
       WHEN coalesce(p.any_ratio, false) THEN 'non_positive'
       WHEN coalesce(q.contra, false) THEN 'contradictory'
       WHEN coalesce(q.n_pairs, 0) < coalesce(n.n_children, 0) * (coalesce(n.n_children, 0) - 1) / 2 THEN 'missing_pair'
       ELSE 'ok' END AS status
FROM sets s
LEFT JOIN per_set p USING (model_id, parent_path)
LEFT JOIN pairs q USING (model_id, parent_path)
LEFT JOIN nodes n ON n.node = s.parent_path
"""

# Each criterion over its model's total; NULL for a zero total.
CRITERIA_NORMALIZE = """
WITH t AS (
  SELECT model_id, sum(price) AS price, sum(product) AS product, sum(service) AS service,
    sum(documentation) AS documentation, sum(lead_time) AS lead_time, sum(flexibility) AS flexibility
  FROM alternatives GROUP BY model_id
)
SELECT a.alt_id, a.model_id,
  CAST(a.price AS DOUBLE) / nullif(CAST(t.price AS DOUBLE), 0) AS price,
  CAST(a.product AS DOUBLE) / nullif(CAST(t.product AS DOUBLE), 0) AS product,
  CAST(a.service AS DOUBLE) / nullif(CAST(t.service AS DOUBLE), 0) AS service,
  CAST(a.documentation AS DOUBLE) / nullif(CAST(t.documentation AS DOUBLE), 0) AS documentation,
  CAST(a.lead_time AS DOUBLE) / nullif(CAST(t.lead_time AS DOUBLE), 0) AS lead_time,
  CAST(a.flexibility AS DOUBLE) / nullif(CAST(t.flexibility AS DOUBLE), 0) AS flexibility
FROM alternatives a JOIN t USING (model_id)
"""

# Suppliers scored by six order-line aggregates under the standard criterion
# weights; rank = 1 + suppliers with a strictly higher score.
SUPPLIER_AHP_RANKING = """
WITH crit AS (
  SELECT l_suppkey, sum(l_extendedprice) AS price, sum(l_quantity) AS product,
    CAST(count(*) AS DOUBLE) AS service,
    CAST(count(DISTINCT l_orderkey) AS DOUBLE) AS documentation,
    CAST(count(DISTINCT l_partkey) AS DOUBLE) AS lead_time,
    CAST(count(DISTINCT CAST(l_shipdate AS DATE)) AS DOUBLE) AS flexibility
  FROM lineitem WHERE l_suppkey IS NOT NULL GROUP BY l_suppkey
),
tot AS (
  SELECT sum(price) AS price, sum(product) AS product, sum(service) AS service,
    sum(documentation) AS documentation, sum(lead_time) AS lead_time, sum(flexibility) AS flexibility
  FROM crit
),
scored AS (
  SELECT c.l_suppkey,
    coalesce(0.3932 * c.price / nullif(t.price, 0), 0)
    + coalesce(0.1170112 * c.product / nullif(t.product, 0), 0)
    + coalesce(0.114366 * c.service / nullif(t.service, 0), 0)
    + coalesce(0.0798228 * c.documentation / nullif(t.documentation, 0), 0)
    + coalesce(0.19707652 * c.lead_time / nullif(t.lead_time, 0), 0)
    + coalesce(0.09852348 * c.flexibility / nullif(t.flexibility, 0), 0) AS score
  FROM crit c, tot t
)
SELECT l_suppkey, score, CAST(rank() OVER (ORDER BY score DESC) AS BIGINT) AS rank FROM scored
"""
