WITH views AS (
    SELECT DISTINCT session, TRY_CAST(regexp_extract(url, '^shop\.example/product/([0-9]+)$', 1) AS BIGINT) AS product
    FROM event_log
    WHERE session IS NOT NULL AND event_type = 'click' AND regexp_matches(url, '^shop\.example/product/[0-9]+$')
),
alone AS (SELECT product, count(*) AS n FROM views GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS sessions,
       count(*)::DOUBLE * (SELECT count(DISTINCT session) FROM views) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM views a JOIN views b ON a.session = b.session AND a.product < b.product
JOIN alone x ON x.product = a.product JOIN alone y ON y.product = b.product
GROUP BY a.product, b.product
