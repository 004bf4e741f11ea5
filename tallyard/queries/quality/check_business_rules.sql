SELECT *, violations = 0 AS passed
FROM (VALUES
    ('subscription_positive_arr', (SELECT count(*) FILTER (arr <= 0) FROM effective_terms)),
    ('subscription_valid_effective_interval',
        (SELECT count(*) FILTER (effective_end_date <= term_start_date) FROM effective_terms)),
    ('no_effective_subscription_overlap', (SELECT count(*) FROM overlapping_terms)),
    ('curated_usage_respects_asof',
        (SELECT count(*) FILTER (event_date > DATE '2026-06-30') FROM past_events)),
    ('arr_snapshot_nonnegative', (SELECT count(*) FILTER (arr_usd < 0) FROM arr_account_monthly)),
    ('hierarchy_resolves_every_account',
        (SELECT count(*) - count(root_account_id) FROM account_dimension)),
    ('closed_won_flag_stage_consistency',
        (SELECT count(*) FILTER (is_won AND NOT (is_closed AND stage_name = '5-Closed Won'))
         FROM clean_opportunities)),
    ('closed_lost_flag_stage_consistency',
        (SELECT count(*) FILTER (is_closed AND NOT (is_won OR stage_name = '6-Closed Lost'))
         FROM clean_opportunities)),
    ('headline_active_arr_positive', (SELECT if(active_arr_usd > 0, 0, 1) FROM headline_metrics)),
    ('headline_customer_count_matches_arr_accounts',
        abs((SELECT active_customer_accounts FROM headline_metrics)
            - (SELECT count(DISTINCT account_id) FROM term_days WHERE day = DATE '2026-06-30')))
) AS checks (check_name, violations)
