SELECT deal.*,
       is_commercial_account,
       is_internal_test,
       is_deleted AS account_is_deleted,
       dates.* EXCLUDE (opportunity_id),
       stage_asof,
       stage_asof_changed_date,
       (
           SELECT (amount * rate_to_usd)::DOUBLE FROM clean_fx_rates AS rate
           WHERE rate.currency = deal.currency AND rate_date = DATE '2026-06-30' AND amount > 0
       ) AS amount_usd_asof,
       (
           SELECT (amount * arg_max(rate_to_usd, rate_date))::DOUBLE FROM clean_fx_rates AS rate
           WHERE rate.currency = deal.currency AND rate_date <= resolved_close_date AND amount > 0
       ) AS amount_usd_at_close
FROM clean_opportunities AS deal
JOIN clean_accounts USING (account_id)
JOIN deal_close_dates AS dates USING (opportunity_id)
JOIN deal_stage_as_of USING (opportunity_id)
