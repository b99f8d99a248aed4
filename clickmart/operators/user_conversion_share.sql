WITH s AS (
    SELECT user_id, session, COUNT(*) AS n, bool_or(event_type = 'success') AS converted
    FROM event_log WHERE user_id IS NOT NULL AND session IS NOT NULL GROUP BY user_id, session
), t AS (SELECT user_id, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE converted) AS converted_sessions, SUM(n) AS own_events FROM s GROUP BY user_id)
SELECT CAST(user_id AS BIGINT) AS user_id, CAST(sessions AS BIGINT) AS sessions, CAST(converted_sessions AS BIGINT) AS converted_sessions,
       CASE WHEN sessions > 0 THEN CAST(CAST((20000 * CAST(converted_sessions AS HUGEINT) + sessions) // (2 * sessions) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS conversion_share, CAST(own_events AS BIGINT) AS own_events
FROM t
