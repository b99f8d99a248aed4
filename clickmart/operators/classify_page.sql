SELECT url,
       CASE WHEN url = 'shop.example' THEN 'main'
            WHEN url = 'shop.example/product' THEN 'product_main'
            WHEN regexp_matches(url, 'shop\.example/product/[0-9]') THEN 'product_' || split_part(url, '/', 3)
            ELSE 'payments' END AS page_type
FROM (SELECT DISTINCT url FROM event_log)
