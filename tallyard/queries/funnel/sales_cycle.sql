SELECT opportunity_type, segment,
       if(is_won, 'won', 'lost') AS outcome,
       count(*) AS deals,
       avg(resolved_close_date - created_date) AS mean_days,
       quantile_cont(resolved_close_date - created_date, 0.5) AS median_days,
       quantile_cont(resolved_close_date - created_date, 0.9) AS p90_days
FROM commercial_deals
JOIN clean_accounts USING (account_id)
WHERE is_closed AND resolved_close_date BETWEEN created_date AND DATE '2026-06-30'
GROUP BY ALL
