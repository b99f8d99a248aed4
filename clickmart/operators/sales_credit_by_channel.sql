WITH once AS (
    SELECT min(seq) AS seq, user_id, session, event_type, event_timestamp
    FROM event_log WHERE session IS NOT NULL
    GROUP BY user_id, user_name, user_agent, device, os, browser, ip, url, session, event_type, event_timestamp
),
visits AS (
    SELECT session,
           first(user_id ORDER BY event_timestamp NULLS LAST, seq) AS user_id,
           first(event_timestamp ORDER BY event_timestamp NULLS LAST, seq) AS start,
           first(seq ORDER BY event_timestamp NULLS LAST, seq) AS first_seq,
           CASE WHEN first(event_type ORDER BY event_timestamp NULLS LAST, seq) = 'main' THEN 'organic' ELSE 'ad' END AS channel,
           count(*) FILTER (event_type = 'success') AS sales
    FROM once GROUP BY session
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start, first_seq) AS place
    FROM visits WHERE user_id IS NOT NULL AND start IS NOT NULL
)
SELECT v.channel AS inflow_type,
       CAST(coalesce(sum(s.sales) FILTER (s.place = v.place), 0) AS BIGINT) AS last_visit,
       CAST(coalesce(sum(s.sales) FILTER (v.place = 1), 0) AS BIGINT) AS first_visit,
       coalesce(sum(s.sales / s.place), 0) AS shared
FROM ranked v LEFT JOIN ranked s ON s.user_id = v.user_id AND s.place >= v.place AND s.sales > 0
GROUP BY v.channel
