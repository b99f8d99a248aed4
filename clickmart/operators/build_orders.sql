WITH steps AS (
    SELECT min(seq) AS seq, session, user_id, url, event_type, event_timestamp
    FROM event_log
    WHERE session IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_id, user_name, user_agent, device, os, browser, ip, url, session, event_type, event_timestamp
),
followed AS (
    SELECT *, lead(event_type) OVER s AS next_type, lead(event_timestamp) OVER s AS next_time
    FROM steps WINDOW s AS (PARTITION BY session ORDER BY event_timestamp, seq)
)
SELECT seq AS order_seq, session, user_id,
       TRY_CAST(nullif(regexp_extract(url, '^shop\.example/product/([0-9]+)$', 1), '') AS BIGINT) AS product,
       event_timestamp AS ordered_at,
       CASE WHEN next_type IN ('success', 'cancel', 'fail') THEN next_type END AS outcome,
       CASE WHEN next_type IN ('success', 'cancel', 'fail') THEN next_time END AS outcome_at
FROM followed WHERE event_type = 'purchase'
