SELECT CAST(user_id AS BIGINT) AS user_id, CAST(COUNT(DISTINCT user_name) AS BIGINT) AS name_count,
       list_sort(list_distinct(list(user_name))) AS names, CAST(COUNT(*) AS BIGINT) AS events
FROM event_log WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(DISTINCT user_name) >= 2
