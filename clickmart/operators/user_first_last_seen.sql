SELECT CAST(user_id AS BIGINT) AS user_id, MIN(event_timestamp) AS first_seen, MAX(event_timestamp) AS last_seen,
       CAST(COUNT(DISTINCT CAST(event_timestamp AS DATE)) AS BIGINT) AS active_days,
       CAST(COUNT(DISTINCT session) AS BIGINT) AS sessions, CAST(COUNT(*) AS BIGINT) AS events
FROM event_log WHERE user_id IS NOT NULL GROUP BY user_id
