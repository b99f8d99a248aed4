SELECT device, os, browser, event_type, CAST(COUNT(*) AS BIGINT) AS events
FROM event_log WHERE session IS NOT NULL GROUP BY device, os, browser, event_type
