-- Final result of the streaming job: sessions and distinct visitors per date.
WITH raw AS (
    SELECT * FROM visit_batch_01
    UNION ALL
    SELECT * FROM visit_batch_02
)
SELECT date, count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors
FROM raw WHERE date IS NOT NULL GROUP BY date
