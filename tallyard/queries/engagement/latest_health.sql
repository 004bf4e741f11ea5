SELECT DISTINCT ON (account_id)
       account_id, snapshot_id, snapshot_month AS latest_health_month, health_score, renewal_risk,
       open_tickets, csm_user_id
FROM clean_health_snapshots
WHERE snapshot_month <= DATE '2026-06-01'
ORDER BY snapshot_month DESC, snapshot_id DESC
