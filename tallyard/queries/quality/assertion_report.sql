WITH keys (filled_check, unique_check, ids) AS (VALUES
    ('accounts_key_not_null', 'accounts_unique_key',
        ARRAY(SELECT account_id FROM clean_accounts)),
    ('users_key_not_null', 'users_unique_key',
        ARRAY(SELECT user_id FROM clean_users)),
    ('opportunities_key_not_null', 'opportunities_unique_key',
        ARRAY(SELECT opportunity_id FROM clean_opportunities)),
    ('subscriptions_key_not_null', 'subscriptions_unique_key',
        ARRAY(SELECT subscription_id FROM clean_subscriptions)),
    ('history_key_not_null', 'stage_history_unique_key',
        ARRAY(SELECT history_id FROM clean_stage_history)),
    ('usage_event_key_not_null', 'usage_deduped_event_key',
        ARRAY(SELECT event_id FROM clean_usage_events)),
    ('cs_snapshot_key_not_null', 'cs_deduped_snapshot_key',
        ARRAY(SELECT snapshot_id FROM clean_health_snapshots)),
    (NULL, 'fx_unique_key',
        ARRAY(SELECT rate_date || currency FROM clean_fx_rates))
),
key_checks AS (
    SELECT unnest([filled_check, unique_check]) AS check_name,
           unnest([len([id FOR id IN ids IF coalesce(id, '') = '']), len(ids) - list_unique(ids)])
               ::BIGINT AS violations
    FROM keys
)
SELECT *, violations = 0 AS passed FROM key_checks WHERE check_name IS NOT NULL
UNION ALL SELECT * FROM check_foreign_keys
UNION ALL SELECT * FROM check_business_rules
