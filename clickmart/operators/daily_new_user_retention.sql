WITH d AS (
    SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS day FROM event_log
    WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), c AS (SELECT user_id, MIN(day) AS cohort_day FROM d GROUP BY user_id),
u AS (
    SELECT c.user_id, c.cohort_day, bool_or(d.day - c.cohort_day BETWEEN 1 AND 7) AS returned
    FROM c JOIN d USING (user_id) GROUP BY c.user_id, c.cohort_day
), t AS (SELECT cohort_day, COUNT(*) AS new_users, COUNT(*) FILTER (WHERE returned) AS returned_7d FROM u GROUP BY cohort_day)
SELECT cohort_day, CAST(new_users AS BIGINT) AS new_users, CAST(returned_7d AS BIGINT) AS returned_7d,
       CASE WHEN new_users > 0 THEN CAST(CAST((20000 * CAST(returned_7d AS HUGEINT) + new_users) // (2 * new_users) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS returned_share
FROM t
