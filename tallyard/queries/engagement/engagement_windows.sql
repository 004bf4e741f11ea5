SELECT window_name, first_day, last_day,
       count(event_id) AS event_count,
       count(DISTINCT event_date) AS observed_days,
       event_count / nullif(observed_days, 0) AS daily_events
FROM (VALUES
    ('pre', DATE '2026-03-01', DATE '2026-03-09'),
    ('incident', DATE '2026-03-10', DATE '2026-03-31'),
    ('post', DATE '2026-04-01', DATE '2026-04-09'),
    ('baseline', DATE '2026-01-01', DATE '2026-02-28'),
    ('recent', DATE '2026-04-01', DATE '2026-06-30')
) AS windows (window_name, first_day, last_day)
LEFT JOIN past_events ON event_date BETWEEN first_day AND last_day
GROUP BY 1, 2, 3
