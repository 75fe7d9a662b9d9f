-- Visitor ids spelled several ways that differ only by leading zeros.
WITH raw AS (
    SELECT 1 AS batch, * FROM visit_batch_01
    UNION ALL
    SELECT 2 AS batch, * FROM visit_batch_02
), ids AS (
    SELECT fullVisitorId,
        CASE WHEN ltrim(fullVisitorId, '0') = '' THEN '0' ELSE ltrim(fullVisitorId, '0') END AS canonical_id
    FROM raw WHERE regexp_full_match(fullVisitorId, '[0-9]+')
)
SELECT canonical_id, count(DISTINCT fullVisitorId) AS spellings, count(*) AS sessions
FROM ids GROUP BY canonical_id HAVING count(DISTINCT fullVisitorId) >= 2
