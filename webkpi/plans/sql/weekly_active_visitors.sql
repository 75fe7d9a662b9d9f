-- Per ISO week and channel: distinct visitors and those active in the week before.
WITH raw AS (
    SELECT * FROM visit_batch_01
    UNION ALL
    SELECT * FROM visit_batch_02
), d AS (
    SELECT fullVisitorId, channelGrouping,
        CAST(date_trunc('week', try_strptime(CAST(date AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start
    FROM raw WHERE fullVisitorId IS NOT NULL
), dated AS (
    SELECT * FROM d WHERE week_start IS NOT NULL
), active AS (
    SELECT DISTINCT fullVisitorId, week_start FROM dated
), per_channel AS (
    SELECT DISTINCT week_start, channelGrouping, fullVisitorId FROM dated
)
SELECT p.week_start, p.channelGrouping, count(*) AS visitors,
    count(a.fullVisitorId) AS returning_visitors,
    CAST(round(CAST(CAST((CAST(count(a.fullVisitorId) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0)) * 100
        AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS returning_share
FROM per_channel p
LEFT JOIN active a ON a.fullVisitorId = p.fullVisitorId AND a.week_start = p.week_start - INTERVAL 7 DAY
GROUP BY p.week_start, p.channelGrouping
