WITH c AS (
    SELECT device, os, browser,
           COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           COUNT(*) FILTER (WHERE event_type = 'success') AS successes,
           COUNT(*) FILTER (WHERE event_type = 'cancel') AS cancels,
           COUNT(*) FILTER (WHERE event_type = 'fail') AS fails
    FROM event_log WHERE session IS NOT NULL AND event_type IN ('purchase', 'success', 'cancel', 'fail')
    GROUP BY device, os, browser
)
SELECT device, os, browser, CAST(purchases AS BIGINT) AS purchases, CAST(successes AS BIGINT) AS successes,
       CAST(cancels AS BIGINT) AS cancels, CAST(fails AS BIGINT) AS fails, CASE WHEN purchases > 0 THEN CAST(CAST((20000 * CAST(successes AS HUGEINT) + purchases) // (2 * purchases) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS success_rate
FROM c
