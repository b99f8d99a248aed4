WITH c AS (
    SELECT CAST(event_timestamp AS DATE) AS day, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
           COUNT(*) FILTER (WHERE event_type = 'fail') AS error_count
    FROM event_log WHERE session IS NOT NULL AND event_timestamp IS NOT NULL AND event_type IN ('purchase', 'fail')
    GROUP BY 1
)
SELECT day, CAST(purchase_count AS BIGINT) AS purchase_count, CAST(error_count AS BIGINT) AS error_count,
       CASE WHEN purchase_count > 0 THEN CAST(CAST((20000 * CAST(error_count AS HUGEINT) + purchase_count) // (2 * purchase_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS error_rate
FROM c
