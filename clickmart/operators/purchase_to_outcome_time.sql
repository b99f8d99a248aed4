WITH o AS (
    SELECT event_type, event_timestamp,
           LEAD(event_type) OVER w AS next_type, LEAD(event_timestamp) OVER w AS next_time
    FROM event_log WHERE session IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY session ORDER BY event_timestamp, seq)
), p AS (
    SELECT next_type AS outcome, date_diff('microsecond', event_timestamp, next_time) AS us
    FROM o WHERE event_type = 'purchase' AND next_type IN ('success', 'cancel', 'fail')
), t AS (SELECT outcome, COUNT(*) AS pairs, SUM(CAST(us AS HUGEINT)) AS total_us, MAX(us) AS max_us FROM p GROUP BY outcome)
SELECT outcome, CAST(pairs AS BIGINT) AS pairs, CAST(CAST((200 * CAST(total_us AS HUGEINT) + (pairs * 1000000)) // (2 * (pairs * 1000000)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_sec,
       CAST(CAST(max_us AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS max_sec
FROM t
