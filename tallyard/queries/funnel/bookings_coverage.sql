SELECT *,
       if(quarter_start = DATE '2026-07-01', 25e6, NULL) AS target_usd,
       growth_usd / target_usd AS coverage,
       (growth_usd + renewal_usd) / target_usd AS coverage_with_renewals
FROM (
    SELECT date_trunc('quarter', resolved_close_date)::DATE AS quarter_start,
           count(*) FILTER (is_open_growth) AS growth_deals,
           coalesce(sum(amount_usd_asof) FILTER (is_open_growth), 0) AS growth_usd,
           count(*) FILTER (NOT is_open_growth) AS renewal_deals,
           coalesce(sum(amount_usd_asof) FILTER (NOT is_open_growth), 0) AS renewal_usd
    FROM commercial_deals
    WHERE is_open AND opportunity_type IN ('New Business', 'Expansion', 'Renewal')
    GROUP BY 1
)
