SELECT l.seq, count(DISTINCT k.session) AS candidates, CASE WHEN count(DISTINCT k.session) = 1 THEN min(k.session) END AS session
FROM event_log l
LEFT JOIN event_log k
  ON k.session IS NOT NULL AND k.user_id = l.user_id
 AND k.event_timestamp BETWEEN l.event_timestamp - INTERVAL 300 SECOND AND l.event_timestamp + INTERVAL 300 SECOND
WHERE l.session IS NULL
GROUP BY l.seq
