SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id, user_name FROM event_log
