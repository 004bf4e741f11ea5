-- The figures of each segment.
SELECT action_segment,
       count(*) AS accounts,
       sum(arr_usd) AS arr_usd,
       avg(coalesce(monthly_events, 0)) AS mean_monthly_events,
       avg(health_score) AS mean_health_score
FROM segment_members
GROUP BY 1
