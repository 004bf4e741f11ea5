SELECT 'clean_accounts' AS table_name, 'staging' AS layer, count(*) AS row_count,
       NULL::DOUBLE AS usd_total
FROM clean_accounts
UNION ALL SELECT 'clean_users', 'staging', count(*), NULL FROM clean_users
UNION ALL SELECT 'clean_opportunities', 'staging', count(*), NULL FROM clean_opportunities
UNION ALL SELECT 'clean_stage_history', 'staging', count(*), NULL FROM clean_stage_history
UNION ALL SELECT 'clean_subscriptions', 'staging', count(*), NULL FROM clean_subscriptions
UNION ALL SELECT 'clean_fx_rates', 'staging', count(*), NULL FROM clean_fx_rates
UNION ALL SELECT 'clean_usage_events', 'staging', count(*), NULL FROM clean_usage_events
UNION ALL SELECT 'clean_health_snapshots', 'staging', count(*), NULL FROM clean_health_snapshots
UNION ALL SELECT 'effective_terms', 'intermediate', count(*), NULL FROM effective_terms
UNION ALL SELECT 'enrich_opportunities', 'intermediate', count(*), sum(amount_usd_asof)
          FROM enrich_opportunities
UNION ALL SELECT 'account_hierarchy', 'intermediate', count(*), NULL FROM account_hierarchy
UNION ALL SELECT 'account_dimension', 'mart', count(*), NULL FROM account_dimension
UNION ALL SELECT 'usage_account_monthly', 'mart', count(*), NULL FROM usage_account_monthly
UNION ALL SELECT 'arr_account_monthly', 'mart', count(*), sum(arr_usd) FROM arr_account_monthly
UNION ALL SELECT 'retention_metrics', 'mart', count(*), NULL FROM retention_metrics
UNION ALL SELECT 'headline_metrics', 'mart', count(*), NULL FROM headline_metrics
UNION ALL SELECT 'open_deals_by_stage', 'mart', count(*), NULL FROM open_deals_by_stage
UNION ALL SELECT 'account_360', 'mart', count(*), sum(arr_usd) FROM account_360
UNION ALL SELECT 'data_quality_audit', 'mart', count(*), NULL FROM audit_counts
