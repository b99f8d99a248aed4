SELECT CASE WHEN url = 'shop.example' THEN 'main'
            WHEN url = 'shop.example/product' THEN 'product_main'
            WHEN regexp_matches(url, 'shop\.example/product/[0-9]') THEN 'product_' || split_part(url, '/', 3)
            ELSE 'payments' END AS page_type,
       CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT session) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users
FROM event_log WHERE session IS NOT NULL GROUP BY 1
