-- The events that count, with their day.
SELECT *, event_ts::DATE AS event_date
FROM clean_usage_events
WHERE NOT is_future_event
