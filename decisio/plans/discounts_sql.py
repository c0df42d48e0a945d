"""Reference SQL (DuckDB dialect) for the discount jobs, used to test them.

Each statement states the result with plain global windows over views named
after the input tables; the Spark jobs must return the same rows.
"""

# Current offer per item: latest valid load.
CURRENT_OFFERS = """
WITH valid AS (
  SELECT * FROM offer_lines
  WHERE value IS NOT NULL AND rate IS NOT NULL AND value > 0 AND rate >= 0 AND rate <= 1
)
SELECT item_id, campaign_id, cluster1, cluster2, value, rate, listed_at, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY loaded_at DESC) AS rn FROM valid)
WHERE rn = 1
"""


# Feed rows unfit for allocation, with the first failing check.
OFFER_QUARANTINE = """
SELECT * FROM (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN rate IS NULL THEN 'null_rate'
                 WHEN value <= 0 THEN 'non_positive_value'
                 WHEN rate < 0 OR rate > 1 THEN 'rate_out_of_range' END AS reason
  FROM offer_lines
) WHERE reason IS NOT NULL
"""


def _allocation(partition: str = "") -> str:
    """Allocation of current offers; ``partition`` names a grouping column or is empty."""
    part = f"PARTITION BY {partition}" if partition else ""
    group = f"GROUP BY {partition}" if partition else ""
    sel_key = f"{partition}," if partition else ""
    join = f"USING ({partition})" if partition else "ON TRUE"
    return f"""
WITH cur AS ({CURRENT_OFFERS}),
items AS (SELECT *, CAST(ROUND(value * (1 - rate), 2) AS DECIMAL(18,2)) AS net_value FROM cur),
run AS (
  SELECT *,
    CAST(SUM(net_value) OVER w AS DECIMAL(38,2)) AS running_net,
    COUNT(*) OVER w AS running_count
  FROM items
  WINDOW w AS ({part} ORDER BY cluster1 ASC NULLS FIRST, cluster2 ASC NULLS FIRST, value DESC NULLS LAST)
),
tiered AS (
  SELECT *, CASE WHEN running_net <= 5000000 OR running_count <= 3000 THEN 1 ELSE 2 END AS tier FROM run
),
fp AS (
  SELECT *, CAST(CASE WHEN tier = 1 THEN rate * 2 ELSE rate END AS DECIMAL(10,4)) AS first_rate FROM tiered
),
fp2 AS (SELECT *, CAST(ROUND(value * (1 - first_rate), 2) AS DECIMAL(38,2)) AS first_net FROM fp),
budget AS (
  SELECT {sel_key}
    SUM(value) AS g,
    COALESCE(SUM(CASE WHEN tier = 1 THEN value - first_net END), 0) AS u1,
    COALESCE(SUM(CASE WHEN tier = 2 THEN value - first_net END), 0) AS u2,
    SUM(first_net) AS fn
  FROM fp2 {group}
),
mult AS (
  SELECT {sel_key}
    CAST(CASE WHEN fn >= 0.3 * g AND u2 <> 0 THEN ROUND((0.7 * g - u1) / u2, 9) ELSE 1 END AS DECIMAL(18,9)) AS multiplier
  FROM budget
),
priced AS (
  SELECT fp2.*, mult.multiplier,
    CAST(CASE WHEN tier = 1 THEN rate * 2 ELSE rate * mult.multiplier END AS DECIMAL(38,13)) AS applied_rate
  FROM fp2 JOIN mult {join}
)
SELECT *, CAST(ROUND(value * CAST(1 - applied_rate AS DECIMAL(19,13)), 2) AS DECIMAL(38,2)) AS final_net
FROM priced
"""


ALLOCATION = _allocation()
CAMPAIGN_ALLOCATION = _allocation("campaign_id")

OFFER_INGEST = CURRENT_OFFERS

OFFER_NET_VALUE = f"""
SELECT item_id, value, rate, CAST(ROUND(value * (1 - rate), 2) AS DECIMAL(18,2)) AS net_value
FROM ({CURRENT_OFFERS})
"""

OFFER_PRIORITY_RANK = f"""
SELECT item_id, cluster1, cluster2, value,
  rank() OVER (ORDER BY cluster1 ASC NULLS FIRST, cluster2 ASC NULLS FIRST, value DESC NULLS LAST) AS priority_rank
FROM ({CURRENT_OFFERS})
"""

OFFER_BOOSTED_DISCOUNT = f"""
SELECT item_id, CAST(rate * 2 AS DECIMAL(10,4)) AS boosted_rate,
  CAST(ROUND(value * (1 - CAST(rate * 2 AS DECIMAL(10,4))), 2) AS DECIMAL(38,2)) AS boosted_net
FROM ({CURRENT_OFFERS})
"""

OFFER_RUNNING_TOTALS = f"SELECT item_id, running_net, running_count FROM ({ALLOCATION})"

CAMPAIGN_RUNNING_TOTALS = f"SELECT item_id, campaign_id, running_net, running_count FROM ({CAMPAIGN_ALLOCATION})"

OFFER_TIER_ASSIGNMENT = f"""
SELECT item_id, running_net, running_count, tier, first_rate, first_net FROM ({ALLOCATION})
"""

DISCOUNT_ALLOCATION = f"""
SELECT item_id, campaign_id, cluster1, cluster2, value, rate, net_value, running_net, running_count,
  tier, applied_rate, final_net
FROM ({ALLOCATION})
"""

CAMPAIGN_DISCOUNT_ALLOCATION = f"""
SELECT item_id, campaign_id, running_net, running_count, tier, multiplier, applied_rate, final_net
FROM ({CAMPAIGN_ALLOCATION})
"""

CAMPAIGN_DISCOUNT_SUMMARY = f"""
SELECT campaign_id, COUNT(*) AS items, CAST(SUM(value) AS DECIMAL(38,2)) AS gross,
  CAST(SUM(CASE WHEN tier = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tier1_items,
  CAST(SUM(CASE WHEN tier = 2 THEN 1 ELSE 0 END) AS BIGINT) AS tier2_items,
  MAX(multiplier) AS multiplier,
  1 - CAST(SUM(first_net) AS DOUBLE) / CAST(SUM(value) AS DOUBLE) AS first_pass_rate,
  1 - CAST(SUM(final_net) AS DOUBLE) / CAST(SUM(value) AS DOUBLE) AS final_rate
FROM ({CAMPAIGN_ALLOCATION})
GROUP BY campaign_id
"""

TIER_BUDGET = f"""
WITH a AS ({ALLOCATION}),
s AS (
  SELECT CAST(SUM(value) AS DECIMAL(38,2)) AS gross,
    CAST(COALESCE(SUM(CASE WHEN tier = 1 THEN value END), 0) AS DECIMAL(38,2)) AS tier1_gross,
    CAST(COALESCE(SUM(CASE WHEN tier = 2 THEN value END), 0) AS DECIMAL(38,2)) AS tier2_gross,
    CAST(COALESCE(SUM(CASE WHEN tier = 1 THEN value - first_net END), 0) AS DECIMAL(38,2)) AS tier1_spend,
    CAST(COALESCE(SUM(CASE WHEN tier = 2 THEN value - first_net END), 0) AS DECIMAL(38,2)) AS tier2_spend,
    SUM(first_net) AS fn,
    MAX(multiplier) AS multiplier
  FROM a
)
SELECT gross, tier1_gross, tier2_gross,
  CAST(0.7 * tier1_gross AS DECIMAL(38,3)) AS tier1_allowance,
  CAST(0.7 * tier2_gross AS DECIMAL(38,3)) AS tier2_allowance,
  tier1_spend, tier2_spend,
  CAST(0.7 * tier1_gross + 0.7 * tier2_gross - tier1_spend AS DECIMAL(38,3)) AS available,
  1 - CAST(fn AS DOUBLE) / CAST(gross AS DOUBLE) AS first_pass_rate,
  multiplier
FROM s
"""

CAMPAIGN_TIER_BUDGET = f"""
WITH a AS ({CAMPAIGN_ALLOCATION}),
s AS (
  SELECT campaign_id, COUNT(*) AS items,
    CAST(SUM(CASE WHEN tier = 1 THEN 1 ELSE 0 END) AS BIGINT) AS tier1_items,
    CAST(SUM(CASE WHEN tier = 2 THEN 1 ELSE 0 END) AS BIGINT) AS tier2_items,
    CAST(SUM(value) AS DECIMAL(38,2)) AS gross,
    CAST(COALESCE(SUM(CASE WHEN tier = 1 THEN value END), 0) AS DECIMAL(38,2)) AS tier1_gross,
    CAST(COALESCE(SUM(CASE WHEN tier = 2 THEN value END), 0) AS DECIMAL(38,2)) AS tier2_gross,
    CAST(COALESCE(SUM(CASE WHEN tier = 1 THEN value - first_net END), 0) AS DECIMAL(38,2)) AS tier1_spend,
    CAST(COALESCE(SUM(CASE WHEN tier = 2 THEN value - first_net END), 0) AS DECIMAL(38,2)) AS tier2_spend,
    SUM(first_net) AS fn,
    MAX(multiplier) AS multiplier
  FROM a GROUP BY campaign_id
)
SELECT campaign_id, items, tier1_items, tier2_items, gross, tier1_gross, tier2_gross,
  CAST(0.7 * tier1_gross AS DECIMAL(38,3)) AS tier1_allowance,
  CAST(0.7 * tier2_gross AS DECIMAL(38,3)) AS tier2_allowance,
  tier1_spend, tier2_spend,
  CAST(0.7 * tier1_gross + 0.7 * tier2_gross - tier1_spend AS DECIMAL(38,3)) AS available,
  1 - CAST(fn AS DOUBLE) / CAST(gross AS DOUBLE) AS first_pass_rate,
  multiplier
FROM s
"""

TIER_DISCOUNT_AUDIT = f"""
WITH a AS ({ALLOCATION}),
tiers AS (SELECT * FROM (VALUES (1), (2)) t(tier)),
per AS (
  SELECT tiers.tier, COUNT(a.item_id) AS items,
    CAST(COALESCE(SUM(a.value), 0) AS DECIMAL(38,2)) AS gross,
    CAST(COALESCE(SUM(a.final_net), 0) AS DECIMAL(38,2)) AS final_net
  FROM tiers LEFT JOIN a ON a.tier = tiers.tier GROUP BY tiers.tier
),
allrows AS (
  SELECT * FROM per
  UNION ALL
  SELECT CAST(NULL AS INTEGER), SUM(items), CAST(SUM(gross) AS DECIMAL(38,2)), CAST(SUM(final_net) AS DECIMAL(38,2))
  FROM per
)
SELECT CAST(tier AS INTEGER) AS tier, CAST(items AS BIGINT) AS items, gross, final_net,
  CASE WHEN items > 0 THEN 1 - CAST(final_net AS DOUBLE) / CAST(gross AS DOUBLE) END AS realised_rate
FROM allrows
"""

GLOBAL_DISCOUNT_RATE = f"""
SELECT 1 - CAST(SUM(net_value) AS DOUBLE) / CAST(SUM(value) AS DOUBLE) AS base_rate,
  1 - CAST(SUM(first_net) AS DOUBLE) / CAST(SUM(value) AS DOUBLE) AS first_pass_rate,
  1 - CAST(SUM(final_net) AS DOUBLE) / CAST(SUM(value) AS DOUBLE) AS final_rate
FROM ({ALLOCATION})
"""

OVER_DISCOUNT_ROWS = f"""
SELECT item_id, campaign_id, tier, rate, applied_rate, final_net FROM ({ALLOCATION}) WHERE applied_rate > 1
"""

_LINEITEM_ITEMS = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey,
  l_returnflag AS cluster1, l_linenumber AS cluster2,
  CAST(ROUND(l_extendedprice, 2) AS DECIMAL(18,2)) AS value,
  CAST(ROUND(0.2 + 2 * l_discount, 4) AS DECIMAL(9,4)) AS rate
FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
"""

_LINEITEM_RUN = f"""
WITH items AS (
  SELECT *, CAST(ROUND(value * (1 - rate), 2) AS DECIMAL(18,2)) AS net_value FROM ({_LINEITEM_ITEMS})
)
SELECT *,
  CAST(SUM(net_value) OVER w AS DECIMAL(38,2)) AS running_net,
  COUNT(*) OVER w AS running_count
FROM items
WINDOW w AS (ORDER BY cluster1 ASC NULLS FIRST, cluster2 ASC NULLS FIRST, value DESC NULLS LAST)
"""

LINEITEM_RUNNING_TOTALS = f"""
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, value, net_value, running_net, running_count
FROM ({_LINEITEM_RUN})
"""

LINEITEM_DISCOUNT_ALLOCATION = f"""
WITH run AS ({_LINEITEM_RUN}),
targets AS (SELECT 0.2 * SUM(value) AS vt, 0.3 * COUNT(*) AS ct FROM run),
tiered AS (
  SELECT run.*, CASE WHEN running_net <= vt OR running_count <= ct THEN 1 ELSE 2 END AS tier
  FROM run, targets
),
fp AS (
  SELECT *, CAST(ROUND(value * (1 - CAST(CASE WHEN tier = 1 THEN rate * 2 ELSE rate END AS DECIMAL(10,4))), 2)
    AS DECIMAL(38,2)) AS first_net
  FROM tiered
),
budget AS (
  SELECT SUM(value) AS g,
    COALESCE(SUM(CASE WHEN tier = 1 THEN value - first_net END), 0) AS u1,
    COALESCE(SUM(CASE WHEN tier = 2 THEN value - first_net END), 0) AS u2,
    SUM(first_net) AS fn,
    SUM(CASE WHEN tier = 1 THEN 1 ELSE 0 END) AS t1
  FROM fp
),
mult AS (
  SELECT *, CAST(CASE WHEN fn >= 0.3 * g AND u2 <> 0 THEN ROUND((0.7 * g - u1) / u2, 9) ELSE 1 END
    AS DECIMAL(18,9)) AS m
  FROM budget
),
fin AS (
  SELECT SUM(CAST(ROUND(value * CAST(1 - CAST(CASE WHEN tier = 1 THEN rate * 2 ELSE rate * m END
    AS DECIMAL(38,13)) AS DECIMAL(19,13)), 2) AS DECIMAL(38,2))) AS final_total
  FROM fp, mult
)
SELECT CAST(t1 AS BIGINT) AS tier1_rows, CAST(g AS DECIMAL(38,2)) AS gross,
  CAST(u1 AS DECIMAL(38,2)) AS tier1_spend, CAST(u2 AS DECIMAL(38,2)) AS tier2_first_spend,
  m AS multiplier, 1 - CAST(final_total AS DOUBLE) / CAST(g AS DOUBLE) AS final_rate
FROM mult, fin
"""

DISCOUNT_PRICE_CHANGES = f"""
WITH new AS ({DISCOUNT_ALLOCATION}), old AS (
    {DISCOUNT_ALLOCATION.replace("offer_lines", "(SELECT * FROM offer_lines WHERE loaded_at < TIMESTAMP '2026-06-01')")}
)
SELECT n.item_id,
       CASE WHEN o.item_id IS NULL THEN 'new' WHEN o.tier <> n.tier THEN 'tier' ELSE 'price' END AS change,
       o.tier AS old_tier, o.final_net AS old_net, n.tier AS new_tier, n.final_net AS new_net
FROM new n LEFT JOIN old o USING (item_id)
WHERE o.item_id IS NULL OR o.tier <> n.tier OR o.final_net <> n.final_net
"""
