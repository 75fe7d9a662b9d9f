-- Per export: rows, repeats within, repeats of earlier exports, late rows and latest date.
WITH raw AS (
    SELECT 1 AS batch, * FROM visit_batch_01
    UNION ALL
    SELECT 2 AS batch, * FROM visit_batch_02
    UNION ALL
    SELECT 3 AS batch, * FROM visit_batch_03
), c AS (
    SELECT batch, channelGrouping, customDimensions, date, device, fullVisitorId, geoNetwork, hits, socialEngagementType, totals, trafficSource, visitId, visitNumber, visitStartTime, count(*) AS c FROM raw GROUP BY ALL
), c2 AS (
    SELECT *, min(batch) OVER (PARTITION BY channelGrouping, customDimensions, date, device, fullVisitorId, geoNetwork, hits, socialEngagementType, totals, trafficSource, visitId, visitNumber, visitStartTime) AS first_batch FROM c
), md AS (
    SELECT batch, max(date) AS max_date FROM raw GROUP BY batch
), rep AS (
    SELECT batch, sum(c) AS total_rows, sum(c) - count(*) AS repeats_within,
        sum(CASE WHEN first_batch < batch THEN c ELSE 0 END) AS repeats_of_earlier
    FROM c2 GROUP BY batch
), late AS (
    SELECT r.batch, count(*) AS late_rows FROM raw r
    WHERE r.date IS NOT NULL AND r.date <= (SELECT max(m.max_date) FROM md m WHERE m.batch < r.batch)
    GROUP BY r.batch
)
SELECT CAST(rep.batch AS INTEGER) AS batch, CAST(total_rows AS BIGINT) AS total_rows,
    CAST(repeats_within AS BIGINT) AS repeats_within, CAST(repeats_of_earlier AS BIGINT) AS repeats_of_earlier,
    CAST(coalesce(late_rows, 0) AS BIGINT) AS late_rows, CAST(md.max_date AS INTEGER) AS max_date
FROM rep LEFT JOIN md USING (batch) LEFT JOIN late USING (batch)
ORDER BY batch
