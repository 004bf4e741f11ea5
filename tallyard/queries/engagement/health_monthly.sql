SELECT snapshot_month,
       avg(health_score) AS avg_health_score,
       count(*) FILTER (renewal_risk = 'High') AS high_risk_accounts,
       count(*) AS scored_accounts
FROM clean_health_snapshots
GROUP BY 1
