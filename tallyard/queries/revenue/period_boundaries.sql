-- Each account's exact ARR before and after each retention period.
SELECT period_name, start_date, rate_date AS end_date, account_id,
       coalesce(sum(arr * rate_to_usd) FILTER (day = start_date), 0) AS before,
       coalesce(sum(arr * rate_to_usd) FILTER (day = rate_date), 0) AS after
FROM term_days
JOIN clean_fx_rates USING (currency)
JOIN (VALUES ('Q2 2026', DATE '2026-03-31'), ('TTM', DATE '2025-06-30'))
    AS periods (period_name, start_date) ON day IN (start_date, rate_date)
WHERE rate_date = DATE '2026-06-30'
GROUP BY 1, 2, 3, 4
