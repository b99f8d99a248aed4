WITH s AS (
    SELECT session, COUNT(*) AS session_events, MAX(CASE WHEN event_type = 'success' THEN 1 ELSE 0 END) AS has_success
    FROM event_log WHERE session IS NOT NULL GROUP BY session
), u AS (
    SELECT user_id, session, COUNT(*) FILTER (WHERE event_type = 'success') AS user_success_events, COUNT(*) AS user_events
    FROM event_log WHERE session IS NOT NULL GROUP BY user_id, session
)
SELECT CAST(u.user_id AS BIGINT) AS user_id, u.session, CAST(s.session_events AS BIGINT) AS session_events,
       CAST(s.has_success AS INTEGER) AS has_success, CAST(u.user_success_events AS BIGINT) AS user_success_events,
       CAST(u.user_events AS BIGINT) AS user_events
FROM u JOIN s USING (session)
