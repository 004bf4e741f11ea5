SELECT snapshot_date, opportunity_id,
       CASE
           WHEN year(snapshot_date) < 2026 THEN 'train'
           WHEN month(snapshot_date) = 3 THEN 'holdout'
           ELSE 'current'
       END AS split,
       stage_asof, opportunity_type, lead_source, region, segment,
       (snapshot_date - created_date)::INT AS age_days,
       date_sub('day', stage_changed_at, snapshot_date::TIMESTAMP)::INT AS stage_age_days,
       amount::DOUBLE * rate_to_usd::DOUBLE AS amount_usd,
       ln(1 + amount_usd) AS log_amount,
       (
           is_won AND is_closed
           AND if(close_date < created_date, coalesce(first_closed_at::DATE, close_date), close_date)
               - snapshot_date BETWEEN 1 AND 92
       ) IS TRUE AS won_92d,
       if(won_92d, amount_usd, 0) AS won_amount_92d
FROM forecast_snapshots
JOIN crm_opportunities AS deal USING (opportunity_id, account_id)
JOIN crm_accounts USING (account_id)
LEFT JOIN first_closings USING (opportunity_id)
ASOF LEFT JOIN fx_rates_daily AS rate ON rate.currency = deal.currency AND rate_date <= snapshot_date
