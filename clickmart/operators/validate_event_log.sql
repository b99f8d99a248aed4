WITH c AS (
    SELECT COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
           COUNT(*) FILTER (WHERE session IS NULL) AS null_session,
           COUNT(*) FILTER (WHERE event_timestamp IS NULL) AS null_timestamp,
           COUNT(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('main', 'main_product', 'product', 'click', 'purchase', 'success', 'cancel', 'fail')) AS unknown_event_type,
           COUNT(*) FILTER (WHERE url IS NULL OR NOT (url = 'shop.example' OR starts_with(url, 'shop.example/'))) AS off_site_url,
           COUNT(*) FILTER (WHERE device IS NULL OR os IS NULL OR browser IS NULL) AS null_environment,
           COUNT(*) FILTER (WHERE event_timestamp >= TIMESTAMP '2026-04-01 00:00:00') AS after_march
    FROM event_log
), r AS (
    SELECT COALESCE(SUM(n - 1), 0) AS reloaded FROM (
        SELECT COUNT(*) AS n FROM event_log
        GROUP BY user_id, user_name, user_agent, device, os, browser, ip, url, session, event_type, event_timestamp)
)
SELECT "check", CAST(bad_rows AS BIGINT) AS bad_rows FROM (
    SELECT 'null_user_id' AS "check", null_user_id AS bad_rows FROM c UNION ALL
    SELECT 'null_session', null_session FROM c UNION ALL
    SELECT 'null_timestamp', null_timestamp FROM c UNION ALL
    SELECT 'unknown_event_type', unknown_event_type FROM c UNION ALL
    SELECT 'off_site_url', off_site_url FROM c UNION ALL
    SELECT 'null_environment', null_environment FROM c UNION ALL
    SELECT 'after_march', after_march FROM c UNION ALL
    SELECT 'reloaded', reloaded FROM r)
