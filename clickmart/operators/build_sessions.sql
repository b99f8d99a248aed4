WITH s AS (SELECT DISTINCT session FROM event_log)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY session COLLATE "binary" ASC NULLS LAST) AS BIGINT) AS session_id, session FROM s
