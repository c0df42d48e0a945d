"""Reference SQL (DuckDB dialect) for the exact causality-panel jobs, used to test them."""

# Latest load per (series_key, t); NaN read as NULL (tested as text, which holds
# on DuckDB 2.0 parquet input where isnan() can miss NaN).
OBSERVATION_INGEST = """
SELECT series_key, t,
  CASE WHEN lower(CAST(y AS VARCHAR)) = 'nan' THEN NULL ELSE y END AS y,
  CASE WHEN lower(CAST(x AS VARCHAR)) = 'nan' THEN NULL ELSE x END AS x
FROM (SELECT *, row_number() OVER (PARTITION BY series_key, t ORDER BY loaded_at DESC) AS rn FROM observations)
WHERE rn = 1
"""

# Differences against the previous complete point of the same series.
PANEL_FIRST_DIFFERENCE = f"""
WITH c AS (SELECT * FROM ({OBSERVATION_INGEST}) WHERE y IS NOT NULL AND x IS NOT NULL),
l AS (
  SELECT series_key, t, y - lag(y) OVER w AS dy, x - lag(x) OVER w AS dx, row_number() OVER w AS rn
  FROM c WINDOW w AS (PARTITION BY series_key ORDER BY t)
)
SELECT series_key, t, dy, dx FROM l WHERE rn > 1
"""

# Row, correction, lateness and gap profile of every series.
SERIES_QUALITY_CHECK = f"""
WITH d AS (SELECT DISTINCT * FROM observations),
r AS (SELECT series_key, COUNT(*) AS raw_rows FROM observations GROUP BY 1),
dd AS (
  SELECT series_key, COUNT(*) AS distinct_rows,
    CAST(SUM(CASE WHEN loaded_at > t + INTERVAL 48 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
  FROM d GROUP BY 1
),
cp AS (
  SELECT series_key, CAST(SUM(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS corrected_points
  FROM (SELECT series_key, t, COUNT(*) AS n FROM d GROUP BY 1, 2) GROUP BY 1
),
p AS (
  SELECT series_key, COUNT(*) AS points,
    CAST(SUM(CASE WHEN y IS NOT NULL AND x IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS complete_points,
    min(t) AS first_t, max(t) AS last_t
  FROM ({OBSERVATION_INGEST}) GROUP BY 1
)
SELECT series_key, raw_rows, distinct_rows, points, complete_points, corrected_points, late_rows, first_t, last_t,
  CAST(date_diff('hour', first_t, last_t) + 1 - points AS BIGINT) AS missing_hours
FROM r JOIN dd USING (series_key) JOIN cp USING (series_key) JOIN p USING (series_key)
"""

# Hourly purchases (y) and clicks (x) for user buckets 0-4, every hour of the span present.
EVENT_HOURLY_PANEL = """
WITH e AS (
  SELECT CAST(((user_id % 5) + 5) % 5 AS INTEGER) AS bucket, date_trunc('hour', ts) AS hour, event_type
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
),
c AS (
  SELECT bucket, hour,
    CAST(SUM(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS y,
    CAST(SUM(CASE WHEN event_type = 'click' THEN 1 ELSE 0 END) AS BIGINT) AS x
  FROM e GROUP BY 1, 2
),
h AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM e),
g AS (SELECT CAST(b AS INTEGER) AS bucket, hour FROM h, range(5) r(b))
SELECT g.bucket, g.hour, coalesce(c.y, 0) AS y, coalesce(c.x, 0) AS x
FROM g LEFT JOIN c USING (bucket, hour)
"""
