WITH u AS (
    SELECT CAST(user_id AS BIGINT) AS user_id, COUNT(*) AS events, COUNT(DISTINCT session) AS sessions,
           COUNT(*) FILTER (WHERE event_type = 'success') AS successes
    FROM event_log WHERE user_id IS NOT NULL GROUP BY user_id
), r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY events DESC, user_id) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, user_id, CAST(events AS BIGINT) AS events, CAST(sessions AS BIGINT) AS sessions,
       CAST(successes AS BIGINT) AS successes
FROM r WHERE rank <= 20
