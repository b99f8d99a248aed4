SELECT session, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS user_count, CAST(COUNT(*) AS BIGINT) AS events,
       list_sort(list_distinct(list(CAST(user_id AS BIGINT)))) AS user_ids
FROM event_log WHERE session IS NOT NULL GROUP BY session HAVING COUNT(DISTINCT user_id) >= 2
