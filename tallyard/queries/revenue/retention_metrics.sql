SELECT period_name, start_date, end_date,
       sum(before)::DOUBLE AS opening_arr_usd,
       sum(after)::DOUBLE AS ending_arr_usd,
       sum(if(before = 0, greatest(after, 0), 0))::DOUBLE AS new_arr_usd,
       sum(if(before > 0, greatest(after - before, 0), 0))::DOUBLE AS expansion_arr_usd,
       sum(if(after > 0, greatest(before - after, 0), 0))::DOUBLE AS contraction_arr_usd,
       sum(if(after = 0, greatest(before, 0), 0))::DOUBLE AS churn_arr_usd,
       sum(after - before)::DOUBLE AS net_new_arr_usd,
       1 - (contraction_arr_usd + churn_arr_usd) / nullif(opening_arr_usd, 0) AS grr,
       sum(if(before > 0, after, 0))::DOUBLE / nullif(opening_arr_usd, 0) AS nrr,
       count(*) FILTER (before > 0) AS opening_accounts,
       count(*) FILTER (after > 0) AS ending_accounts
FROM period_boundaries
GROUP BY 1, 2, 3
