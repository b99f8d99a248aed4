SELECT CAST(MIN(seq) AS BIGINT) AS first_seq, CAST(COUNT(*) AS BIGINT) AS copies,
       list_sort(list(CAST(seq AS BIGINT)))[2:] AS extra_seqs
FROM event_log
GROUP BY user_id, user_name, user_agent, device, os, browser, ip, url, session, event_type, event_timestamp
HAVING COUNT(*) >= 2
