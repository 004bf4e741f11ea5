SELECT event_date,
       count(*) AS event_count,
       count(DISTINCT account_id) AS active_accounts,
       count(DISTINCT user_email) AS active_users,
       count(DISTINCT session_id) AS sessions
FROM past_events
GROUP BY ALL
