SELECT date_trunc('quarter', resolved_close_date)::DATE AS quarter_start,
       opportunity_type,
       count(*) AS won_deals,
       sum(amount_usd_at_close) AS won_usd,
       count(*) - count(amount_usd_at_close) AS unconverted_deals
FROM commercial_deals
WHERE is_won AND amount > 0 AND resolved_close_date <= DATE '2026-06-30'
GROUP BY ALL
