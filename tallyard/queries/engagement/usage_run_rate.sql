SELECT account_id,
       sum(if(month_no IN (1, 2), event_count, 0)) / 2 AS jan_feb_monthly_events,
       sum(if(month_no IN (4, 5, 6), event_count, 0)) / 3 AS apr_jun_monthly_events,
       sum(if(month_no IN (4, 5, 6), active_users, 0)) / 3 AS apr_jun_monthly_users,
       apr_jun_monthly_events / nullif(jan_feb_monthly_events, 0) AS usage_ratio_post_vs_pre
FROM (
    SELECT *, date_diff('month', DATE '2025-12-01', usage_month) AS month_no
    FROM usage_account_monthly
)
GROUP BY 1
