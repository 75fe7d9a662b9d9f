-- The ten session measures as the text written.
WITH raw AS (
    SELECT 1 AS batch, * FROM visit_batch_01
    UNION ALL
    SELECT 2 AS batch, * FROM visit_batch_02
)
SELECT fullVisitorId, visitId, visitStartTime,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.visits') END AS visits,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.hits') END AS hits,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.pageviews') END AS pageviews,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.bounces') END AS bounces,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.newVisits') END AS newVisits,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.sessionQualityDim') END AS sessionQualityDim,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.timeOnSite') END AS timeOnSite,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.totalTransactionRevenue') END AS totalTransactionRevenue,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.transactionRevenue') END AS transactionRevenue,
    CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.transactions') END AS transactions
FROM raw
