SELECT id, "user", user_agent, ip, url, session, event_type, "timestamp", CAST(COUNT(*) AS BIGINT) AS copies
FROM event_feed GROUP BY ALL HAVING COUNT(*) >= 2
