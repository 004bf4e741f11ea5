SELECT period_name, account_id,
       before::DOUBLE AS start_arr_usd,
       after::DOUBLE AS end_arr_usd,
       if(before = 0, greatest(after, 0), 0)::DOUBLE AS new_arr_usd,
       if(before > 0, greatest(after - before, 0), 0)::DOUBLE AS expansion_arr_usd,
       if(after > 0, greatest(before - after, 0), 0)::DOUBLE AS contraction_arr_usd,
       if(after = 0, greatest(before, 0), 0)::DOUBLE AS churn_arr_usd
FROM period_boundaries
