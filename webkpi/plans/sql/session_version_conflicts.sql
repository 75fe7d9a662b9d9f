-- Session keys exported in two or more differing versions.
WITH raw AS (
    SELECT 1 AS batch, * FROM visit_batch_01
    UNION ALL
    SELECT 2 AS batch, * FROM visit_batch_02
    UNION ALL
    SELECT 3 AS batch, * FROM visit_batch_03
), d AS (
    SELECT DISTINCT batch, channelGrouping, customDimensions, date, device, fullVisitorId, geoNetwork, hits, socialEngagementType, totals, trafficSource, visitId, visitNumber, visitStartTime FROM raw WHERE fullVisitorId IS NOT NULL
)
SELECT fullVisitorId, visitId,
    count(DISTINCT (channelGrouping, customDimensions, date, device, fullVisitorId, geoNetwork, hits, socialEngagementType, totals, trafficSource, visitId, visitNumber, visitStartTime)) AS versions,
    list_sort(list(DISTINCT CAST(batch AS INTEGER))) AS batches
FROM d GROUP BY fullVisitorId, visitId
HAVING count(DISTINCT (channelGrouping, customDimensions, date, device, fullVisitorId, geoNetwork, hits, socialEngagementType, totals, trafficSource, visitId, visitNumber, visitStartTime)) >= 2
