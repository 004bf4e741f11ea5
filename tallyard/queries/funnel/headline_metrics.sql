SELECT DATE '2026-06-30' AS as_of_date,
       (SELECT round(sum(arr_usd::DECIMAL(30, 8)), 2)::DOUBLE FROM account_arr) AS active_arr_usd,
       (SELECT count(account_id) FROM account_arr) AS active_customer_accounts,
       round(sum(amount_usd_at_close::DECIMAL(30, 8)) FILTER (is_booking), 2)::DOUBLE
           AS q2_new_business_won_usd,
       (sum((is_won IS TRUE)::INT) FILTER (is_decision))::BIGINT AS ttm_wins,
       count(*) FILTER (is_decision) AS ttm_decisions,
       ttm_wins / ttm_decisions AS ttm_win_rate,
       round(sum(amount_usd_asof::DECIMAL(30, 8)) FILTER (is_open_growth), 2)::DOUBLE
           AS open_growth_usd,
       count(*) FILTER (is_open_growth AND amount > 0) AS valued_open_opportunities,
       count(*) FILTER (is_open_growth) AS open_opportunities,
       NULL::DOUBLE AS coverage,
       'Coverage needs a bookings target, and the sources hold none.' AS coverage_note
FROM commercial_deals
