SELECT *
FROM (
    SELECT opportunity_id,
           unnest([
               if(amount <= 0, 'nonpositive_amount', NULL),
               if(amount IS NULL, 'missing_amount', NULL),
               if(close_date < created_date AND resolved_close_date IS NOT NULL,
                  'close_date_repaired', NULL),
               if(resolved_close_date IS NULL, 'close_date_unresolved', NULL),
               if(history_rows = 0, 'missing_history', NULL),
               if(is_internal_test IS NULL, 'unknown_account', NULL),
               if(currency <> billing_currency, 'currency_mismatch', NULL)
           ]) AS reason,
           account_id, amount, currency, close_date, resolved_close_date
    FROM clean_opportunities
    JOIN deal_close_dates USING (opportunity_id)
    JOIN deal_stage_as_of USING (opportunity_id)
    LEFT JOIN clean_accounts USING (account_id)
)
WHERE reason IS NOT NULL
