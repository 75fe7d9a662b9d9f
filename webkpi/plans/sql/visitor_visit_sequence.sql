-- Each visitor's sessions numbered by date (NULL dates first); ties in any order.
WITH raw AS (
    SELECT 1 AS batch, * FROM visit_batch_01
    UNION ALL
    SELECT 2 AS batch, * FROM visit_batch_02
)
SELECT fullVisitorId, date,
    CAST(row_number() OVER (PARTITION BY fullVisitorId ORDER BY date ASC NULLS FIRST) AS INTEGER) AS seq
FROM raw
