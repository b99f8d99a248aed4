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
    SELECT CAST(hour(first_time) AS INTEGER) AS start_hour, inflow_type, COUNT(*) AS session_count, SUM(purchases) AS purchase_count, SUM(successes) AS success_count
    FROM facts GROUP BY ALL
)
SELECT start_hour, inflow_type, CAST(session_count AS BIGINT) AS session_count,
       CAST(purchase_count AS BIGINT) AS purchase_count, CASE WHEN session_count > 0 THEN CAST(CAST((20000 * CAST(purchase_count AS HUGEINT) + session_count) // (2 * session_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS purchase_rate,
       CAST(success_count AS BIGINT) AS success_count, CASE WHEN session_count > 0 THEN CAST(CAST((20000 * CAST(success_count AS HUGEINT) + session_count) // (2 * session_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS success_rate
FROM t
