-- The terms that make up ARR on each month-end.
SELECT term.*, arr * rate_to_usd AS usd
FROM term_days AS term
JOIN clean_fx_rates AS rate ON rate.currency = term.currency AND rate_date = day
WHERE day = last_day(day)
