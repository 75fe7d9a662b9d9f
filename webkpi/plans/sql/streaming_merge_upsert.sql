-- Final result of the streaming job: the same as the batch report.
WITH raw AS (
    SELECT 1 AS batch, * FROM visit_batch_01
    UNION ALL
    SELECT 2 AS batch, * FROM visit_batch_02
    UNION ALL
    SELECT 3 AS batch, * FROM visit_batch_03
), d AS (
    SELECT channelGrouping, customDimensions, date, device, fullVisitorId, geoNetwork, hits, socialEngagementType, totals, trafficSource, visitId, visitNumber, visitStartTime, max(batch) AS source_batch FROM raw GROUP BY ALL
), k AS (
    SELECT *, max(source_batch) OVER (PARTITION BY fullVisitorId, visitId) AS top_batch FROM d
), m AS (
    SELECT source_batch AS batch, channelGrouping, customDimensions, date, device, fullVisitorId, geoNetwork, hits, socialEngagementType, totals, trafficSource, visitId, visitNumber, visitStartTime FROM k
    WHERE fullVisitorId IS NULL OR source_batch = top_batch
)
SELECT CAST(batch AS INTEGER) AS source_batch, channelGrouping, customDimensions, date, device, fullVisitorId, geoNetwork, hits, socialEngagementType, totals, trafficSource, visitId, visitNumber, visitStartTime FROM m
