SELECT DISTINCT ON (snapshot_id) * EXCLUDE (walk_id, arrival_no)
FROM (
    SELECT *, 'landed' AS origin, NULL AS walk_id, NULL AS arrival_no FROM clean_health_snapshots
    UNION ALL
    SELECT trim(snapshot_id, ' '), trim(account_id, ' '), snapshot_month, health_score,
           trim(csm_user_id, ' '), trim(renewal_risk, ' '), open_tickets, source_page,
           source_request, 'new', walk_id, arrival_no
    FROM load_health_responses
)
WHERE snapshot_id <> ''
ORDER BY walk_id NULLS FIRST, arrival_no
