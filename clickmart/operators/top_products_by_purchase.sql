WITH c AS (
    SELECT TRY_CAST(regexp_extract(url, '^shop\.example/product/([0-9]+)$', 1) AS BIGINT) AS product, COUNT(*) AS purchases
    FROM event_log WHERE event_type = 'purchase' AND regexp_full_match(url, 'shop\.example/product/[0-9]+')
    GROUP BY 1
), r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY purchases DESC, product) AS rank FROM c WHERE product IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, product, CAST(purchases AS BIGINT) AS purchases FROM r WHERE rank <= 10
