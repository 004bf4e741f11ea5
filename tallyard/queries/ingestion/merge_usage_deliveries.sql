SELECT DISTINCT ON (event_id) * EXCLUDE (line_id)
FROM (
    SELECT *, 'landed' AS origin, NULL AS line_id FROM clean_usage_events
    UNION ALL
    SELECT trim(event_id, ' '), trim(account_id, ' '), lower(trim(user_email, ' ')),
           trim(event_name, ' '), event_ts, trim(session_id, ' '),
           (event_ts >= DATE '2026-07-01') IS TRUE, 'new', line_id
    FROM load_usage_log
)
WHERE event_id <> ''
ORDER BY line_id NULLS FIRST
