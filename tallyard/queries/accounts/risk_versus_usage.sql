SELECT renewal_risk,
       CASE
           WHEN usage_ratio_post_vs_pre IS NULL THEN 'no_baseline'
           WHEN round(usage_ratio_post_vs_pre, 12) > 1 THEN 'rising'
           WHEN round(usage_ratio_post_vs_pre, 12) >= 0.8 THEN 'stable'
           ELSE 'declining'
       END AS usage_trend,
       count(*) AS accounts,
       sum(coalesce(arr_usd, 0)) AS arr_usd,
       count(*) FILTER (targeted_reengagement_candidate) AS candidates,
       avg(health_score) AS avg_health_score
FROM account_360
GROUP BY 1, 2
