WITH s AS (
    SELECT session, COUNT(*) AS size FROM event_log WHERE session IS NOT NULL GROUP BY session
), us AS (
    SELECT user_id, session, COUNT(*) FILTER (WHERE event_type = 'success') AS own_success
    FROM event_log WHERE session IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, session
), u AS (
    SELECT us.user_id, CAST(COUNT(*) AS DOUBLE) AS sc, CAST(SUM(s.size) AS DOUBLE) AS ev, CAST(SUM(us.own_success) AS DOUBLE) AS su
    FROM us JOIN s USING (session) GROUP BY us.user_id
)
SELECT CAST(COUNT(*) AS BIGINT) AS users,
       CASE WHEN COUNT(*) >= 2 AND MIN(sc) < MAX(sc) AND MIN(su) < MAX(su) THEN corr(sc, su) END AS corr_sessions_success,
       CASE WHEN COUNT(*) >= 2 AND MIN(ev) < MAX(ev) AND MIN(su) < MAX(su) THEN corr(ev, su) END AS corr_events_success
FROM u
