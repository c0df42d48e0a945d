"""DuckDB statements for the results of the daily offer loads and the offer history."""

VALID = "value IS NOT NULL AND rate IS NOT NULL AND value > 0 AND rate >= 0 AND rate <= 1"

OFFER_DAILY_LOAD = f"""
WITH days AS (
    SELECT loaded_at::date AS load_date, count(*) AS received FROM offer_lines GROUP BY 1
), invalid AS (
    SELECT loaded_at::date AS load_date, count(*) AS invalid
    FROM (SELECT DISTINCT * FROM offer_lines WHERE NOT coalesce({VALID}, false)) GROUP BY 1
), valid AS (
    SELECT DISTINCT item_id, loaded_at, value FROM offer_lines WHERE {VALID}
), firsts AS (
    SELECT item_id, min(loaded_at::date) AS load_date FROM valid GROUP BY 1
), changed AS (
    SELECT v.load_date, count_if(v.load_date = f.load_date) AS new_items, count_if(v.load_date > f.load_date) AS updated_items
    FROM (SELECT DISTINCT item_id, loaded_at::date AS load_date FROM valid) v JOIN firsts f USING (item_id) GROUP BY 1
), states AS (
    SELECT d.load_date, v.item_id, arg_max(v.value, v.loaded_at) AS value
    FROM days d JOIN valid v ON v.loaded_at::date <= d.load_date GROUP BY 1, 2
), totals AS (
    SELECT load_date, count(*) AS current_items, sum(value) AS current_gross FROM states GROUP BY 1
)
SELECT load_date, received, coalesce(invalid, 0) AS invalid, coalesce(new_items, 0) AS new_items,
       coalesce(updated_items, 0) AS updated_items, coalesce(current_items, 0) AS current_items,
       coalesce(current_gross, 0)::decimal(38, 2) AS current_gross
FROM days LEFT JOIN invalid USING (load_date) LEFT JOIN changed USING (load_date) LEFT JOIN totals USING (load_date)
"""

OFFER_HISTORY = f"""
SELECT item_id, loaded_at AS valid_from, lead(loaded_at) OVER versions AS valid_to,
       lead(loaded_at) OVER versions IS NULL AS is_current, campaign_id, cluster1, cluster2, value, rate, listed_at
FROM (SELECT DISTINCT * FROM offer_lines WHERE {VALID})
WINDOW versions AS (PARTITION BY item_id ORDER BY loaded_at)
"""
