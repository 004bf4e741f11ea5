WITH judged AS (
    SELECT account_id,
           coalesce(arr * rate_to_usd, 0) AS worth,
           (term_start_date <= rate_date AND rate_date < effective_end_date) IS TRUE AS effective,
           unnest(['effective', 'dates_only', 'status_only']) AS definition,
           unnest([
               effective,
               (term_start_date <= rate_date AND rate_date < term_end_date) IS TRUE,
               (status = 'Active') IS TRUE
           ]) AS counted
    FROM effective_terms
    JOIN clean_fx_rates USING (currency)
    WHERE rate_date = DATE '2026-06-30'
)
SELECT definition,
       count(*) FILTER (counted) AS active_lines,
       count(DISTINCT account_id) FILTER (counted) AS accounts,
       sum(if(counted, worth, 0))::DOUBLE AS arr_usd,
       sum(if(counted AND NOT effective, worth, 0))::DOUBLE AS extra_usd,
       sum(if(effective AND NOT counted, worth, 0))::DOUBLE AS missed_usd
FROM (SELECT unnest(['effective', 'dates_only', 'status_only']) AS definition)
LEFT JOIN judged USING (definition)
GROUP BY ALL
