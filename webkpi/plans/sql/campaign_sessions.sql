-- Sessions from a named campaign.
WITH raw AS (
    SELECT 1 AS batch, * FROM visit_batch_01
    UNION ALL
    SELECT 2 AS batch, * FROM visit_batch_02
), s AS (
    SELECT
        batch, fullVisitorId, visitId, visitStartTime, date,
        TRY_CAST(substr(CAST(date AS VARCHAR), 1, 4) AS INTEGER) AS year,
        channelGrouping,
        CASE WHEN json_valid(device) THEN json_extract_string(device, '$.browser') END AS browser,
        CASE WHEN json_valid(device) THEN json_extract_string(device, '$.deviceCategory') END AS deviceCategory,
        CASE WHEN json_valid(device) THEN json_extract_string(device, '$.operatingSystem') END AS operatingSystem,
        CASE WHEN json_valid(geoNetwork) THEN json_extract_string(geoNetwork, '$.country') END AS country,
        CASE WHEN json_valid(geoNetwork) THEN json_extract_string(geoNetwork, '$.continent') END AS continent,
        CASE WHEN json_valid(trafficSource) THEN json_extract_string(trafficSource, '$.campaign') END AS campaign,
        CASE WHEN json_valid(trafficSource) THEN json_extract_string(trafficSource, '$.source') END AS source,
        CASE WHEN json_valid(trafficSource) THEN json_extract_string(trafficSource, '$.medium') END AS medium,
        CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.transactionRevenue') END AS revenue_text,
        CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.transactions') END AS transactions_text,
        CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.timeOnSite') END AS time_on_site_text,
        CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.bounces') END AS bounces_text,
        CASE WHEN json_valid(totals) THEN json_extract_string(totals, '$.newVisits') END AS new_visits_text
    FROM raw
), f AS (
    SELECT *,
        CASE WHEN regexp_full_match(revenue_text, '-?[0-9]+') THEN TRY_CAST(revenue_text AS INTEGER) END AS revenue32,
        CASE WHEN regexp_full_match(revenue_text, '-?[0-9]+') THEN TRY_CAST(revenue_text AS BIGINT) END AS revenue64,
        CASE WHEN regexp_full_match(transactions_text, '-?[0-9]+') THEN TRY_CAST(transactions_text AS INTEGER) END AS transactions,
        CASE WHEN regexp_full_match(time_on_site_text, '-?[0-9]+') THEN TRY_CAST(time_on_site_text AS INTEGER) END AS time_on_site,
        CASE WHEN regexp_full_match(bounces_text, '-?[0-9]+') THEN TRY_CAST(bounces_text AS INTEGER) END AS bounces,
        TRY_CAST(bounces_text AS DOUBLE) AS bounces_double
    FROM s
)
SELECT fullVisitorId, visitId, visitStartTime, campaign
FROM f WHERE campaign <> '(not set)'
