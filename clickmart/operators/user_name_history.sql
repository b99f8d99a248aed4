WITH named AS (
    SELECT user_id, user_name, event_timestamp, seq,
           lag(user_name) OVER (PARTITION BY user_id ORDER BY event_timestamp, seq) AS earlier
    FROM event_log
    WHERE user_id IS NOT NULL AND user_name IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT user_id, row_number() OVER u AS version, user_name, event_timestamp AS valid_from, lead(event_timestamp) OVER u AS valid_to
FROM named WHERE earlier IS DISTINCT FROM user_name
WINDOW u AS (PARTITION BY user_id ORDER BY event_timestamp, seq)
