SELECT * EXCLUDE (is_future_event, event_date) FROM past_events
