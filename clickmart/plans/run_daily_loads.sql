WITH feed AS (
    SELECT *, CAST(received_at AS DATE) AS day, CAST(round("timestamp" * 1000000) AS BIGINT) AS micros
    FROM feed_deliveries
),
loads AS (
    SELECT day, count(*) AS loaded_rows FROM feed GROUP BY day
),
first_load AS (
    SELECT session, min(day) AS day FROM feed WHERE session IS NOT NULL GROUP BY session
),
touched AS (
    SELECT t.day,
           count(*) FILTER (f.day = t.day) AS new_sessions,
           count(*) FILTER (f.day < t.day) AS reopened_sessions
    FROM (SELECT DISTINCT day, session FROM feed WHERE session IS NOT NULL) t JOIN first_load f USING (session)
    GROUP BY t.day
),
so_far AS (
    SELECT l.day, session,
           arg_min(coalesce(event_type = 'main', false), (micros IS NULL, coalesce(micros, 0), received_at, delivery_no)) AS organic,
           count(*) FILTER (event_type = 'success') AS successes
    FROM loads l JOIN feed f ON f.day <= l.day
    WHERE session IS NOT NULL
    GROUP BY l.day, session
),
channels AS (
    SELECT day, organic,
           CAST((CAST(sum(successes) AS BIGINT) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(20, 0)) / 100 AS rate
    FROM so_far GROUP BY day, organic
)
SELECT l.day AS load_day, l.loaded_rows,
       coalesce(t.new_sessions, 0) AS new_sessions, coalesce(t.reopened_sessions, 0) AS reopened_sessions,
       CAST((SELECT rate FROM channels c WHERE c.day = l.day AND organic) AS DECIMAL(20, 2)) AS organic_success_rate,
       CAST((SELECT rate FROM channels c WHERE c.day = l.day AND NOT organic) AS DECIMAL(20, 2)) AS ad_success_rate
FROM loads l LEFT JOIN touched t USING (day)
