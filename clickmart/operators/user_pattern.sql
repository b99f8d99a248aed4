WITH rows_ AS (
    SELECT user_id, session, event_type FROM event_log WHERE session IS NOT NULL
), per_session AS (
    SELECT session, COUNT(*) AS size, MAX(CASE WHEN event_type = 'success' THEN 1 ELSE 0 END) AS has_success
    FROM rows_ GROUP BY session
), per_user_session AS (
    SELECT user_id, session, COUNT(*) FILTER (WHERE event_type = 'success') AS own_success
    FROM rows_ GROUP BY user_id, session
), totals AS (
    SELECT u.user_id, COUNT(*) AS session_count, SUM(s.has_success) AS total_success_session,
           SUM(s.size) AS total_user_event, SUM(u.own_success) AS total_success_event
    FROM per_user_session u JOIN per_session s USING (session) GROUP BY u.user_id
)
SELECT CAST(user_id AS BIGINT) AS user_id,
       CAST(session_count AS BIGINT) AS session_count,
       CAST(total_success_session AS BIGINT) AS total_success_session,
       CAST(total_user_event AS BIGINT) AS total_user_event,
       CAST(total_success_event AS BIGINT) AS total_success_event,
       CAST(CAST((200 * CAST(total_user_event AS HUGEINT) + session_count) // (2 * session_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS avg_event_count
FROM totals
