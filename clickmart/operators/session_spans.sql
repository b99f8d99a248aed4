SELECT device, browser, session, MIN(event_timestamp) AS first_time, MAX(event_timestamp) AS last_time,
       CAST(CAST(date_diff('microsecond', MIN(event_timestamp), MAX(event_timestamp)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) AS span_sec,
       CAST(COUNT(*) AS BIGINT) AS events
FROM event_log WHERE session IS NOT NULL GROUP BY device, browser, session
