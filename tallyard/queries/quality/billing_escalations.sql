WITH active AS (SELECT * FROM term_days WHERE day = DATE '2026-06-30'),
findings AS (
    SELECT subscription_id, 'future_active_successor' AS reason
    FROM effective_terms
    WHERE status = 'Active' AND term_start_date > DATE '2026-06-30'
      AND subscription_id IN (SELECT replaced_by_subscription_id FROM effective_terms)
    UNION ALL
    SELECT subscription_id, 'amended_still_active' FROM active WHERE status = 'Amended'
    UNION ALL
    SELECT subscription_id, 'noncommercial_account'
    FROM active ANTI JOIN (FROM clean_accounts WHERE is_commercial_account) USING (account_id)
    UNION ALL
    SELECT subscription_id, 'no_rate' FROM active ANTI JOIN priced_terms USING (subscription_id, day)
)
SELECT subscription_id, reason, account_id, arr, currency, term_start_date, effective_end_date
FROM findings
JOIN effective_terms USING (subscription_id)
