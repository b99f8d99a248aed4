WITH spans AS (
    SELECT device, browser, session,
           date_diff('microsecond', MIN(event_timestamp), MAX(event_timestamp)) AS span_us
    FROM event_log WHERE session IS NOT NULL GROUP BY device, browser, session
), means AS (
    SELECT device, browser, SUM(CAST(span_us AS HUGEINT)) AS total_us, COUNT(span_us) AS n
    FROM spans GROUP BY device, browser
)
SELECT device, browser,
       CASE WHEN n > 0 THEN CAST(CAST((200 * total_us + n * 1000000) // (2 * n * 1000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_session_duration_sec
FROM means
ORDER BY avg_session_duration_sec ASC NULLS LAST, device, browser
