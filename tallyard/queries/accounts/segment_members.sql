-- The segment of each paying account.
SELECT account_id, arr_usd, apr_jun_monthly_events AS monthly_events, health_score,
       CASE
           WHEN unwell THEN if(fading, if(is_key, 'rescue', 'win_back'), 'repair')
           WHEN fading THEN 're_engage'
           WHEN health_score IS NULL THEN 'assess'
           WHEN ratio <= 1.25 THEN if(is_key, 'protect', 'maintain')
           ELSE 'expand'
       END AS action_segment
FROM (
    SELECT *,
           coalesce(apr_jun_monthly_events, 0) AS events,
           round(usage_ratio_post_vs_pre, 12) AS ratio,
           events = 0 OR ratio < 0.8 AS fading,
           renewal_risk = 'High' OR health_score < 50 AS unwell,
           arr_usd >= quantile_cont(arr_usd, 0.75) OVER () AS is_key
    FROM account_360
    WHERE arr_usd > 0
)
