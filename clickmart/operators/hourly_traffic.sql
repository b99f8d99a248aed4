SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT session) AS BIGINT) AS sessions, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM event_log GROUP BY 1
