SELECT owner_user_id, rep.full_name, rep.manager_user_id, manager.full_name AS manager_name,
       count(*) FILTER (is_open_growth) AS open_opportunities,
       coalesce(sum(amount_usd_asof) FILTER (is_open_growth), 0) AS open_growth_usd,
       coalesce(sum(amount_usd_at_close) FILTER (is_booking), 0) AS q2_new_business_won_usd,
       count(*) FILTER (is_decision) AS ttm_decisions,
       count(*) FILTER (is_decision AND is_won) AS ttm_wins,
       ttm_wins / nullif(ttm_decisions, 0) AS ttm_win_rate
FROM commercial_deals
LEFT JOIN clean_users AS rep ON rep.user_id = owner_user_id
LEFT JOIN clean_users AS manager ON manager.user_id = rep.manager_user_id
GROUP BY 1, 2, 3, 4
