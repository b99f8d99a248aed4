WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY session ORDER BY event_timestamp ASC NULLS LAST, seq) AS rn
    FROM event_log WHERE session IS NOT NULL
)
SELECT session, CAST(user_id AS BIGINT) AS user_id, event_type AS first_event_type, event_timestamp AS first_time,
       CAST(seq AS BIGINT) AS first_seq, CASE WHEN event_type = 'main' THEN 'organic' ELSE 'ad' END AS inflow_type
FROM ranked WHERE rn = 1
