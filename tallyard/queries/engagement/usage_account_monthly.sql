SELECT account_id,
       date_trunc('month', event_date)::DATE AS usage_month,
       count(*) AS event_count,
       count(DISTINCT user_email) AS active_users,
       count(DISTINCT session_id) AS session_count
FROM past_events
GROUP BY ALL
