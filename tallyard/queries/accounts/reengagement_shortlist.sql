SELECT account_id,
       row_number() OVER (ORDER BY arr_usd DESC NULLS LAST, account_id) AS list_rank,
       account_name, region, segment, arr_usd, jan_feb_monthly_events, apr_jun_monthly_events,
       usage_ratio_post_vs_pre, health_score, renewal_risk, days_to_contract_event,
       next_contract_event_date
FROM account_360
WHERE targeted_reengagement_candidate
