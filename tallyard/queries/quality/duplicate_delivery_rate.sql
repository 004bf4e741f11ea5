WITH copies AS (
    SELECT event_id, ingestion_row_id,
           make_timestamp(epoch_us(event_ts))::DATE AS day,
           {account: account_id, email: user_email, name: event_name, ts: event_ts, s: session_id}
               AS content
    FROM product_usage_events
)
SELECT original.day AS event_date,
       count(*) AS deliveries,
       count(DISTINCT event_id) AS unique_events,
       count(DISTINCT event_id) FILTER (copies.ingestion_row_id > original.ingestion_row_id)
           AS redelivered_events,
       count(DISTINCT event_id) FILTER (copies.content IS DISTINCT FROM original.content)
           AS conflicting_events,
       (deliveries - unique_events) / deliveries AS duplicate_rate
FROM copies
JOIN (SELECT DISTINCT ON (event_id) * FROM copies ORDER BY ingestion_row_id) AS original
    USING (event_id)
GROUP BY 1
