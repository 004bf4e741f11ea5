SELECT trim(COLUMNS('snapshot_id|account_id'), ' '),
       snapshot_month,
       health_score,
       trim(COLUMNS('csm_user_id|renewal_risk'), ' '),
       open_tickets,
       source_page,
       source_request
FROM cs_health_snapshots
WHERE ingestion_row_id IN (
    SELECT min(ingestion_row_id) FROM cs_health_snapshots GROUP BY snapshot_id
)
