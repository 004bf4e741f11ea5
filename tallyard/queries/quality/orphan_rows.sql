SELECT 'opportunity_account_fk' AS check_name, opportunity_id AS row_id, account_id AS missing_key
FROM clean_opportunities ANTI JOIN clean_accounts USING (account_id)
UNION ALL
SELECT 'subscription_account_fk', subscription_id, account_id
FROM clean_subscriptions ANTI JOIN clean_accounts USING (account_id)
UNION ALL
SELECT 'history_opportunity_fk', history_id, opportunity_id
FROM clean_stage_history ANTI JOIN clean_opportunities USING (opportunity_id)
UNION ALL
SELECT 'usage_account_fk', event_id, account_id
FROM clean_usage_events ANTI JOIN clean_accounts USING (account_id)
UNION ALL
SELECT 'cs_account_fk', snapshot_id, account_id
FROM clean_health_snapshots ANTI JOIN clean_accounts USING (account_id)
UNION ALL
SELECT 'cs_csm_fk', snapshot_id, csm_user_id
FROM clean_health_snapshots ANTI JOIN clean_users ON user_id = csm_user_id
UNION ALL
SELECT 'replacement_fk', subscription_id, replaced_by_subscription_id
FROM clean_subscriptions
WHERE replaced_by_subscription_id NOT IN (SELECT subscription_id FROM clean_subscriptions)
