WITH judged AS (
    SELECT line_id, file_name,
           if(json_valid(line_text), line_text, 'null')::JSON AS document,
           CASE
               WHEN json_type(document) <> 'OBJECT' THEN 'not_json'
               WHEN list_has_all(
                   json_keys(document),
                   ['event_id', 'account_id', 'user_email', 'event_name', 'event_ts', 'session_id']
               ) THEN 'landed'
               ELSE 'missing_key'
           END AS status,
           if(status = 'landed', document, NULL) AS event,
           regexp_extract(
               event ->> 'event_ts', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'
           ) AS written
    FROM usage_log_lines
)
SELECT line_id, file_name, status,
       event ->> 'event_id' AS event_id,
       event ->> 'account_id' AS account_id,
       event ->> 'user_email' AS user_email,
       event ->> 'event_name' AS event_name,
       make_timestamp(epoch_us(try_cast(
           written || if(regexp_matches(written, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ
       ))) AS event_ts,
       event ->> 'session_id' AS session_id
FROM judged
