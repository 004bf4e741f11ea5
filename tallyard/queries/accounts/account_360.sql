SELECT account_id, account_name, domain, region, segment, industry, parent_account_id,
       parent_account_name, root_account_id, root_account_name, hierarchy_depth, arr_usd,
       next_contract_event_date,
       (next_contract_event_date - DATE '2026-06-30')::INT AS days_to_contract_event,
       jan_feb_monthly_events, apr_jun_monthly_events, usage_ratio_post_vs_pre,
       apr_jun_monthly_users,
       health.* EXCLUDE (account_id, snapshot_id),
       (round(usage_ratio_post_vs_pre, 12) < 0.8 AND renewal_risk IN ('High', 'Medium')
           AND days_to_contract_event <= 180) IS TRUE AS targeted_reengagement_candidate
FROM account_dimension
JOIN account_arr USING (account_id)
LEFT JOIN usage_run_rate USING (account_id)
LEFT JOIN latest_health AS health USING (account_id)
