WITH counts AS (
    SELECT device, os, browser,
           COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           COUNT(*) FILTER (WHERE event_type = 'fail') AS fails
    FROM event_log WHERE session IS NOT NULL GROUP BY device, os, browser
), mart AS (
    SELECT device, os, browser,
           CASE WHEN device IS NOT NULL AND os IS NOT NULL AND browser IS NOT NULL AND purchases > 0 THEN purchases END AS purchase_count,
           fails AS error_count
    FROM counts WHERE fails > 0
)
SELECT device, os, browser,
       CAST(purchase_count AS BIGINT) AS purchase_count,
       CAST(error_count AS BIGINT) AS error_count,
       CAST(CAST((20000 * CAST(error_count AS HUGEINT) + purchase_count) // (2 * purchase_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS error_rate
FROM mart
ORDER BY error_rate DESC NULLS FIRST, device, os, browser
