WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), DATE '2026-06-30', INTERVAL 1 DAY))::DATE
               AS event_date
    FROM past_events
),
cells AS (
    SELECT calendar.event_date, names.event_name, count(event_id) AS events
    FROM calendar
    JOIN (SELECT DISTINCT event_name FROM past_events) AS names ON true
    LEFT JOIN past_events AS event
        ON event.event_date = calendar.event_date
        AND event.event_name IS NOT DISTINCT FROM names.event_name
    GROUP BY ALL
),
compared AS (
    SELECT event_date, events,
           coalesce(event_count, 0) AS day_events,
           coalesce(active_accounts, 0) AS day_accounts,
           if(count(*) OVER baseline = 28, 1, NULL) AS if_ready,
           if_ready * sum(events) OVER baseline AS name_total,
           nullif(if_ready * sum(coalesce(event_count, 0)) OVER baseline, 0) AS event_total,
           nullif(if_ready * sum(coalesce(active_accounts, 0)) OVER baseline, 0) AS account_total
    FROM cells
    LEFT JOIN engagement_daily USING (event_date)
    WINDOW baseline AS (
        PARTITION BY event_name ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
)
SELECT event_date,
       day_events AS event_count,
       day_accounts AS active_accounts,
       max(day_events * 28 / event_total) AS event_ratio,
       max(day_accounts * 28 / account_total) AS account_ratio,
       sum(abs(events / nullif(day_events, 0) - name_total / event_total)) / 2 AS mix_shift,
       (least(event_ratio, account_ratio) < 0.5) IS TRUE AS is_alert
FROM compared
GROUP BY 1, 2, 3
