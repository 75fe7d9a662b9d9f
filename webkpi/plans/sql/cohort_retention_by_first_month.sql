-- Visitors of each first-month cohort active in each later month.
WITH raw AS (
    SELECT 1 AS batch, * FROM visit_batch_01
    UNION ALL
    SELECT 2 AS batch, * FROM visit_batch_02
), m AS (
    SELECT DISTINCT fullVisitorId, CAST(date // 100 AS INTEGER) AS month
    FROM raw WHERE fullVisitorId IS NOT NULL AND date IS NOT NULL
), c AS (
    SELECT *, min(month) OVER (PARTITION BY fullVisitorId) AS cohort FROM m
), a AS (
    SELECT cohort, CAST((month // 100) * 12 + month % 100 - ((cohort // 100) * 12 + cohort % 100) AS INTEGER) AS months_since,
        count(*) AS active_visitors
    FROM c GROUP BY ALL
)
SELECT cohort, months_since,
    max(CASE WHEN months_since = 0 THEN active_visitors END) OVER (PARTITION BY cohort) AS cohort_size,
    active_visitors,
    CAST(active_visitors AS DOUBLE) / max(CASE WHEN months_since = 0 THEN active_visitors END) OVER (PARTITION BY cohort) AS retention
FROM a
