SELECT day AS arr_date,
       total.currency,
       active_lines,
       arr::DOUBLE AS arr_local,
       rate_date,
       (day - rate_date)::INT AS rate_age_days,
       arr::DOUBLE * rate_to_usd::DOUBLE AS arr_usd
FROM (
    SELECT day, currency, count(*) AS active_lines, sum(coalesce(arr, 0)) AS arr
    FROM term_days
    GROUP BY ALL
) AS total
ASOF LEFT JOIN clean_fx_rates AS rate ON rate.currency = total.currency AND rate_date <= day
