SELECT session, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchase_count,
       CAST(COUNT(*) FILTER (WHERE event_type = 'success') AS BIGINT) AS success_count,
       CAST(COUNT(*) FILTER (WHERE event_type = 'cancel') AS BIGINT) AS cancel_count,
       CAST(COUNT(*) FILTER (WHERE event_type = 'fail') AS BIGINT) AS fail_count
FROM event_log WHERE session IS NOT NULL GROUP BY session
