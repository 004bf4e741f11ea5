WITH families AS (
    SELECT period_name,
           sum(before) AS family_before,
           sum(after) AS family_after,
           sum(if(after >= 0, greatest(before - after, 0), 0)) AS members_loss
    FROM period_boundaries
    LEFT JOIN account_hierarchy USING (account_id)
    GROUP BY period_name, coalesce(root_account_id, account_id)
)
SELECT period_name,
       sum(before)::DOUBLE AS opening_arr_usd,
       sum(after)::DOUBLE AS ending_arr_usd,
       sum(if(before = 0, greatest(after, 0), 0))::DOUBLE AS new_arr_usd,
       sum(if(before > 0, greatest(after - before, 0), 0))::DOUBLE AS expansion_arr_usd,
       sum(if(after > 0, greatest(before - after, 0), 0))::DOUBLE AS contraction_arr_usd,
       sum(if(after = 0, greatest(before, 0), 0))::DOUBLE AS churn_arr_usd,
       1 - (contraction_arr_usd + churn_arr_usd) / nullif(opening_arr_usd, 0) AS grr,
       sum(if(before > 0, after, 0))::DOUBLE / nullif(opening_arr_usd, 0) AS nrr,
       count(*) FILTER (before > 0) AS opening_families,
       count(*) FILTER (after > 0) AS ending_families,
       sum(members_loss - if(after >= 0, greatest(before - after, 0), 0))::DOUBLE AS hidden_loss_usd
FROM families AS renamed (period_name, before, after, members_loss)
GROUP BY 1
