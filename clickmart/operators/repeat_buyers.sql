SELECT CAST(user_id AS BIGINT) AS user_id, CAST(COUNT(DISTINCT session) AS BIGINT) AS success_sessions,
       CAST(COUNT(*) AS BIGINT) AS success_events, MIN(event_timestamp) AS first_success, MAX(event_timestamp) AS last_success
FROM event_log WHERE user_id IS NOT NULL AND session IS NOT NULL AND event_type = 'success'
GROUP BY user_id HAVING COUNT(DISTINCT session) >= 2
