SELECT slice_kind,
       coalesce(nullif(label, ''), 'Unknown') AS slice_value,
       count(*) AS decisions,
       count(*) FILTER (is_won) AS wins,
       wins / decisions AS win_rate,
       sum(usd) AS decided_usd,
       sum(if(is_won, usd, 0)) AS won_usd,
       won_usd / nullif(decided_usd, 0) AS weighted_win_rate
FROM (
    SELECT is_won,
           coalesce(amount_usd_at_close, 0) AS usd,
           unnest(['all', 'region', 'segment', 'lead_source']) AS slice_kind,
           unnest(['all', region, segment, lead_source]) AS label
    FROM commercial_deals
    JOIN clean_accounts USING (account_id)
    WHERE is_decision
)
GROUP BY 1, 2
