SELECT trim(COLUMNS('event_id|account_id'), ' '),
       lower(trim(user_email, ' ')) AS user_email,
       trim(event_name, ' ') AS event_name,
       make_timestamp(epoch_us(event_ts)) AS event_ts,
       trim(session_id, ' ') AS session_id,
       (make_timestamp(epoch_us(event_ts))::DATE > DATE '2026-06-30') IS TRUE AS is_future_event
FROM product_usage_events
WHERE ingestion_row_id IN (SELECT min(ingestion_row_id) FROM product_usage_events GROUP BY event_id)
