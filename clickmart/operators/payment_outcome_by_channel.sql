WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY session ORDER BY event_timestamp ASC NULLS LAST, seq) AS rn
    FROM event_log WHERE session IS NOT NULL
), facts AS (
    SELECT session,
           arg_max(CASE WHEN rn = 1 THEN user_id END, rn = 1) AS user_id,
           MAX(CASE WHEN rn = 1 THEN event_timestamp END) AS first_time,
           arg_max(CASE WHEN rn = 1 THEN device END, rn = 1) AS first_device,
           CASE WHEN bool_or(rn = 1 AND event_type = 'main') THEN 'organic' ELSE 'ad' END AS inflow_type,
           COUNT(*) AS events,
           COUNT(*) FILTER (WHERE event_type = 'click') AS clicks,
           COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           COUNT(*) FILTER (WHERE event_type = 'success') AS successes,
           COUNT(*) FILTER (WHERE event_type = 'cancel') AS cancels,
           COUNT(*) FILTER (WHERE event_type = 'fail') AS fails,
           date_diff('microsecond', MIN(event_timestamp), MAX(event_timestamp)) AS span_us
    FROM ranked GROUP BY session
), t AS (
    SELECT inflow_type, SUM(purchases) AS purchases, SUM(successes) AS successes, SUM(cancels) AS cancels, SUM(fails) AS fails
    FROM facts GROUP BY inflow_type
)
SELECT inflow_type, CAST(purchases AS BIGINT) AS purchases, CAST(successes AS BIGINT) AS successes,
       CAST(cancels AS BIGINT) AS cancels, CAST(fails AS BIGINT) AS fails, CASE WHEN purchases > 0 THEN CAST(CAST((20000 * CAST(cancels AS HUGEINT) + purchases) // (2 * purchases) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS cancel_rate
FROM t
