-- Durations are left out: they come from first and last times, which copies don't move.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, user_name, user_agent, device, os, browser, ip, url, session, event_type, event_timestamp
        ORDER BY seq) AS copy
    FROM event_log WHERE session IS NOT NULL
), builds AS (
    SELECT 'before' AS build, * FROM numbered
    UNION ALL
    SELECT 'after', * FROM numbered WHERE copy = 1
), visits AS (
    SELECT build, session, COUNT(*) AS events,
           COUNT_IF(event_type = 'purchase') AS bought,
           COUNT_IF(event_type = 'success') AS paid,
           FIRST(event_type ORDER BY event_timestamp NULLS LAST, seq) AS opening,
           FIRST(user_id ORDER BY event_timestamp NULLS LAST, seq) AS visitor
    FROM builds GROUP BY build, session
), own AS (
    SELECT build, session, user_id, COUNT_IF(event_type = 'success') AS own_paid
    FROM builds GROUP BY build, session, user_id
), users AS (
    SELECT build, user_id, COUNT(*) AS sessions, COUNT_IF(paid > 0) AS paying, SUM(events) AS events, SUM(own_paid) AS own_paid
    FROM own JOIN visits USING (build, session) GROUP BY build, user_id
), channels AS (
    SELECT build, CASE WHEN opening = 'main' THEN 'organic' ELSE 'ad' END AS channel,
           COUNT(DISTINCT visitor) AS visitors, COUNT(*) AS sessions, SUM(bought) AS bought, SUM(paid) AS paid
    FROM visits GROUP BY build, channel
), failures AS (
    SELECT build, device, os, browser, COUNT_IF(event_type = 'fail') AS failed,
           CASE WHEN device IS NOT NULL AND os IS NOT NULL AND browser IS NOT NULL
                THEN NULLIF(COUNT_IF(event_type = 'purchase'), 0) END AS bought
    FROM builds GROUP BY build, device, os, browser HAVING failed > 0
), fractions AS (
    SELECT build, 'mart_user_pattern' AS mart, CAST(CAST(user_id AS BIGINT) AS VARCHAR) AS key_1, NULL AS key_2, NULL AS key_3,
           unnest(['session_count', 'total_success_session', 'total_user_event', 'total_success_event', 'avg_event_count']) AS measure,
           unnest([sessions, paying, events, own_paid, events]) AS over,
           unnest([1, 1, 1, 1, sessions]) AS under
    FROM users
    UNION ALL
    SELECT build, 'mart_conversion_rate', channel, NULL, NULL,
           unnest(['user_count', 'session_count', 'purchase_count', 'purchase_rate', 'success_count', 'success_rate']),
           unnest([visitors, sessions, bought, 100 * bought, paid, 100 * paid]),
           unnest([1, 1, 1, sessions, 1, sessions])
    FROM channels
    UNION ALL
    SELECT build, 'mart_error_rate', device, os, browser,
           unnest(['purchase_count', 'error_count', 'error_rate']),
           unnest([bought, failed, 100 * failed]),
           unnest([1, 1, bought])
    FROM failures
), measures AS (
    SELECT *, CAST(CAST((200 * CAST(over AS HUGEINT) + under) // (2 * under) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS value
    FROM fractions
)
SELECT mart, key_1, key_2, key_3, measure,
       MAX(value) FILTER (WHERE build = 'before') AS before,
       MAX(value) FILTER (WHERE build = 'after') AS after
FROM measures
GROUP BY mart, key_1, key_2, key_3, measure
HAVING before IS DISTINCT FROM after
