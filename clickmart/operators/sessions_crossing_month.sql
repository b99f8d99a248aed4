SELECT session, MIN(event_timestamp) AS first_time, MAX(event_timestamp) AS last_time, CAST(COUNT(*) AS BIGINT) AS events
FROM event_log WHERE session IS NOT NULL GROUP BY session
HAVING date_trunc('month', MIN(event_timestamp)) <> date_trunc('month', MAX(event_timestamp))
