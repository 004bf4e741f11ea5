SELECT coalesce(opportunity_id, source_opportunity_id) AS opportunity_id,
       any_value(deal.account_id) AS account_id,
       CASE
           WHEN count(opportunity_id) = 0 THEN 'not_booked'
           WHEN count(source_opportunity_id) = 0 THEN 'not_billed'
           WHEN bool_or(term.account_id IS DISTINCT FROM deal.account_id) THEN 'other_account'
           ELSE 'linked'
       END AS finding,
       count(source_opportunity_id) AS terms,
       min(term_start_date) AS first_start_date,
       any_value(amount_usd_asof) AS booked_usd,
       sum(first_arr_usd)::DOUBLE AS billed_arr_usd,
       billed_arr_usd - booked_usd AS gap_usd
FROM (SELECT * FROM commercial_deals WHERE is_won AND amount > 0 AND resolved_close_date <= DATE '2026-06-30') AS deal
FULL JOIN (
    SELECT source_opportunity_id, account_id, term_start_date,
           if(term_start_date = min(term_start_date) OVER (PARTITION BY source_opportunity_id), arr * rate_to_usd, NULL)
               AS first_arr_usd
    FROM clean_subscriptions
    LEFT JOIN (SELECT * FROM clean_fx_rates WHERE rate_date = DATE '2026-06-30') USING (currency)
    WHERE source_opportunity_id IS NOT NULL
) AS term ON source_opportunity_id = opportunity_id
GROUP BY 1
