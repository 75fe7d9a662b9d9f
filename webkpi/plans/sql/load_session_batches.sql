-- Both exports with their batch number; every row and repeat kept.
WITH raw AS (
    SELECT 1 AS batch, * FROM visit_batch_01
    UNION ALL
    SELECT 2 AS batch, * FROM visit_batch_02
)
SELECT batch, channelGrouping, customDimensions, date, device, fullVisitorId, geoNetwork, hits, socialEngagementType, totals, trafficSource, visitId, visitNumber, visitStartTime FROM raw
