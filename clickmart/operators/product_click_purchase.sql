WITH p AS (
    SELECT TRY_CAST(regexp_extract(url, '^shop\.example/product/([0-9]+)$', 1) AS BIGINT) AS product, event_type
    FROM event_log WHERE event_type IN ('click', 'purchase') AND regexp_full_match(url, 'shop\.example/product/[0-9]+')
), c AS (
    SELECT product, COUNT(*) FILTER (WHERE event_type = 'click') AS clicks, COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
    FROM p WHERE product IS NOT NULL GROUP BY product
)
SELECT product, CAST(clicks AS BIGINT) AS clicks, CAST(purchases AS BIGINT) AS purchases,
       CASE WHEN clicks > 0 THEN CAST(CAST((20000 * CAST(purchases AS HUGEINT) + clicks) // (2 * clicks) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS purchase_per_100_clicks
FROM c
