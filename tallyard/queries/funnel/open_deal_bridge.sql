SELECT month_end,
       kind AS opportunity_type,
       count(*) FILTER (was_open) AS opening_deals,
       count(*) FILTER (is_new) AS created_deals,
       count(*) FILTER (leaves AND as_won) AS won_deals,
       count(*) FILTER (leaves AND NOT as_won) AS lost_deals,
       count(*) FILTER (stays_open) AS ending_deals,
       coalesce(sum(amount_usd_asof) FILTER (was_open), 0) AS opening_usd,
       coalesce(sum(amount_usd_asof) FILTER (is_new), 0) AS created_usd,
       coalesce(sum(amount_usd_asof) FILTER (leaves AND as_won), 0) AS won_usd,
       coalesce(sum(amount_usd_asof) FILTER (leaves AND NOT as_won), 0) AS lost_usd,
       coalesce(sum(amount_usd_asof) FILTER (stays_open), 0) AS ending_usd
FROM (
    SELECT kind,
           amount_usd_asof,
           last_day(first_day) AS month_end,
           created_date < first_day AND coalesce(state_closed_date >= first_day, true) AS was_open,
           created_date BETWEEN first_day AND month_end AS is_new,
           if(state_closed_date < created_date, created_date, state_closed_date) BETWEEN first_day AND month_end AS leaves,
           if(first_close_stage IS NULL, is_won IS TRUE, first_close_stage = '5-Closed Won') AS as_won,
           created_date <= month_end AND coalesce(state_closed_date > month_end, true) AS stays_open
    FROM (
        SELECT range::DATE AS first_day, unnest(['New Business', 'Expansion']) AS kind
        FROM range(DATE '2025-07-01', DATE '2026-07-01', INTERVAL 1 MONTH)
    )
    LEFT JOIN commercial_deals ON opportunity_type = kind AND created_date IS NOT NULL
)
GROUP BY ALL
