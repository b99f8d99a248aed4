WITH steps AS (
    SELECT CASE WHEN url = 'shop.example' THEN 'main'
                WHEN url = 'shop.example/product' THEN 'product_main'
                WHEN regexp_matches(url, 'shop\.example/product/[0-9]') THEN 'product_' || split_part(url, '/', 3)
                ELSE 'payments' END AS from_page,
           session, event_timestamp, min(seq) AS seq
    FROM event_log
    WHERE session IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY user_id, user_name, user_agent, device, os, browser, ip, url, session, event_type, event_timestamp
),
counts AS (
    SELECT from_page, to_page, count(*) AS transitions
    FROM (SELECT from_page, lead(from_page) OVER (PARTITION BY session ORDER BY event_timestamp, seq) AS to_page FROM steps)
    GROUP BY from_page, to_page
)
SELECT from_page, to_page, transitions,
       CAST(CAST((20000 * transitions + total) // (2 * total) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(20, 2)) AS share
FROM (SELECT *, CAST(sum(transitions) OVER (PARTITION BY from_page) AS BIGINT) AS total FROM counts)
