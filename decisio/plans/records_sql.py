"""Reference SQL (DuckDB dialect) for the list-row jobs, used to test them."""

# One record per position up to the longest array; rows with a NULL array give none.
ARRAYS_TO_RECORDS = """
SELECT doc_id, list_name, row_no, CAST(pos AS INTEGER) AS pos,
  col_a[pos] AS col_a, col_b[pos] AS col_b, col_c[pos] AS col_c
FROM (
  SELECT *, unnest(generate_series(1, greatest(len(col_a), len(col_b), len(col_c)))) AS pos
  FROM doc_lists
  WHERE col_a IS NOT NULL AND col_b IS NOT NULL AND col_c IS NOT NULL
)
"""

# Distinct rows with a NULL array, or non-empty arrays of unequal length.
RAGGED_ARRAY_ROWS = """
WITH d AS (SELECT DISTINCT * FROM doc_lists),
s AS (
  SELECT doc_id, list_name, row_no,
    CAST(len(col_a) AS INTEGER) AS len_a, CAST(len(col_b) AS INTEGER) AS len_b, CAST(len(col_c) AS INTEGER) AS len_c,
    col_a IS NULL OR col_b IS NULL OR col_c IS NULL AS any_null
  FROM d
),
t AS (
  SELECT *,
    CASE WHEN any_null THEN 'null_array'
         WHEN greatest(CASE WHEN len_a > 0 THEN len_a END, CASE WHEN len_b > 0 THEN len_b END,
                       CASE WHEN len_c > 0 THEN len_c END)
           <> least(CASE WHEN len_a > 0 THEN len_a END, CASE WHEN len_b > 0 THEN len_b END,
                    CASE WHEN len_c > 0 THEN len_c END)
         THEN 'unequal_length' END AS issue
  FROM s
)
SELECT doc_id, list_name, row_no, issue, len_a, len_b, len_c FROM t WHERE issue IS NOT NULL
"""

DOCUMENT_IMPORT = """
WITH records AS (
    SELECT l.doc_id, h.doc_type, l.list_name, l.row_no, generate_subscripts(l.zipped, 1) AS pos, unnest(l.zipped) AS record
    FROM (
        SELECT *, list_zip(col_a, col_b, col_c) AS zipped FROM (SELECT DISTINCT * FROM doc_lists)
        WHERE col_a IS NOT NULL AND col_b IS NOT NULL AND col_c IS NOT NULL
    ) l JOIN doc_headers h USING (doc_id)
)
SELECT doc_id, doc_type, list_name, row_number() OVER (PARTITION BY doc_id, list_name ORDER BY row_no, pos) AS position,
       record[1] AS col_a, record[2] AS col_b, record[3] AS col_c
FROM records
"""
