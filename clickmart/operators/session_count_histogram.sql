WITH s AS (SELECT session, COUNT(*) AS n FROM event_log WHERE session IS NOT NULL GROUP BY session),
h AS (SELECT n AS session_events, COUNT(*) AS sessions FROM s GROUP BY n),
t AS (SELECT *, SUM(sessions) OVER () AS total FROM h)
SELECT CAST(session_events AS BIGINT) AS session_events, CAST(sessions AS BIGINT) AS sessions, CASE WHEN total > 0 THEN CAST(CAST((20000 * CAST(sessions AS HUGEINT) + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS share FROM t
