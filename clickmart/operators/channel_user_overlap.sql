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
), per_user AS (
    SELECT user_id, bool_or(inflow_type = 'organic') AS organic, bool_or(inflow_type = 'ad') AS ad
    FROM facts WHERE user_id IS NOT NULL GROUP BY user_id
), seg AS (
    SELECT CASE WHEN organic AND ad THEN 'both' WHEN organic THEN 'organic_only' ELSE 'ad_only' END AS segment FROM per_user
)
SELECT s.segment, CAST(COUNT(seg.segment) AS BIGINT) AS users
FROM (VALUES ('organic_only'), ('ad_only'), ('both')) s(segment) LEFT JOIN seg USING (segment)
GROUP BY s.segment
