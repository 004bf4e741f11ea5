WITH months AS (
    SELECT last_day(DATE '2025-06-01' + to_months(range::INT)) AS opens,
           last_day(opens + 1) AS month_end
    FROM range(12)
),
valued AS (
    SELECT opens, month_end, account_id,
           coalesce(sum(arr * closing.rate_to_usd) FILTER (day = opens), 0) AS before,
           coalesce(sum(arr * closing.rate_to_usd) FILTER (day = month_end), 0) AS after,
           coalesce(sum(arr * opening.rate_to_usd) FILTER (day = opens), 0) AS as_reported
    FROM term_days AS term
    JOIN months ON day IN (opens, month_end)
    ASOF LEFT JOIN clean_fx_rates AS closing
        ON closing.currency = term.currency AND closing.rate_date <= month_end
    ASOF LEFT JOIN clean_fx_rates AS opening
        ON opening.currency = term.currency AND opening.rate_date <= opens
    GROUP BY 1, 2, 3
),
with_past AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM effective_terms AS earlier
               WHERE earlier.account_id IS NOT DISTINCT FROM valued.account_id
                 AND arr > 0 AND term_start_date < effective_end_date AND term_start_date < opens
           ) AS has_paid
    FROM valued
)
SELECT month_end,
       coalesce(sum(before), 0)::DOUBLE AS opening_arr_usd,
       sum(if(before = 0 AND NOT has_paid, greatest(after, 0), 0))::DOUBLE AS new_arr_usd,
       sum(if(before = 0 AND has_paid, greatest(after, 0), 0))::DOUBLE AS reactivation_arr_usd,
       sum(if(before > 0, greatest(after - before, 0), 0))::DOUBLE AS expansion_arr_usd,
       sum(if(after > 0, greatest(before - after, 0), 0))::DOUBLE AS contraction_arr_usd,
       sum(if(after = 0, greatest(before, 0), 0))::DOUBLE AS churn_arr_usd,
       coalesce(sum(after), 0)::DOUBLE AS ending_arr_usd,
       coalesce(sum(before - as_reported), 0)::DOUBLE AS fx_effect_usd
FROM months
LEFT JOIN with_past USING (month_end)
GROUP BY 1
