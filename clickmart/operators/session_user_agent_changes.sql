SELECT session, CAST(COUNT(DISTINCT {'d': device, 'o': os, 'b': browser}) AS BIGINT) AS environments, CAST(COUNT(*) AS BIGINT) AS events
FROM event_log WHERE session IS NOT NULL GROUP BY session
HAVING COUNT(DISTINCT {'d': device, 'o': os, 'b': browser}) >= 2
