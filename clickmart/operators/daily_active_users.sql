SELECT CAST(event_timestamp AS DATE) AS day, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(DISTINCT session) AS BIGINT) AS sessions, CAST(COUNT(*) AS BIGINT) AS events
FROM event_log WHERE event_timestamp IS NOT NULL GROUP BY 1
