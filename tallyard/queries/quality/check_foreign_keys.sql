SELECT check_name, count(row_id) AS violations, violations = 0 AS passed
FROM (
    SELECT unnest([
        'opportunity_account_fk', 'subscription_account_fk', 'history_opportunity_fk',
        'usage_account_fk', 'cs_account_fk', 'cs_csm_fk', 'replacement_fk'
    ]) AS check_name
)
LEFT JOIN orphan_rows USING (check_name)
GROUP BY 1
