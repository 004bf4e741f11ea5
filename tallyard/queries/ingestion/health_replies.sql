-- What each stored response of the health API says.
SELECT walk_id, request,
       if(json_valid(body), body, 'null')::JSON AS document,
       json_exists(document, '$.error') AS is_failure,
       NOT is_failure AND json_type(document, '$.page') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           AND json_type(document, '$.results') = 'ARRAY' AS is_page,
       CASE
           WHEN is_failure THEN nullif(document ->> 'retry_url', '')
           WHEN is_page THEN nullif(document ->> 'next_cursor', '') || '.json'
       END AS next_request
FROM cs_health_responses
