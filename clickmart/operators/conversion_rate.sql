SELECT CASE WHEN opening = 'main' THEN 'organic' ELSE 'ad' END AS inflow_type,
       COUNT(DISTINCT visitor) AS user_count,
       COUNT(*) AS session_count,
       CAST(SUM(bought) AS BIGINT) AS purchase_count,
       CAST(CAST((20000 * SUM(bought) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS purchase_rate,
       CAST(SUM(paid) AS BIGINT) AS success_count,
       CAST(CAST((20000 * SUM(paid) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS success_rate
FROM (
    SELECT FIRST(event_type ORDER BY event_timestamp NULLS LAST, seq) AS opening,
           FIRST(user_id ORDER BY event_timestamp NULLS LAST, seq) AS visitor,
           COUNT_IF(event_type = 'purchase') AS bought,
           COUNT_IF(event_type = 'success') AS paid
    FROM event_log
    WHERE session IS NOT NULL
    GROUP BY session
)
GROUP BY inflow_type
