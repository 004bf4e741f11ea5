WITH RECURSIVE made AS (
    SELECT DISTINCT walk_id, 1 AS step, 'cursor_01.json' AS request FROM health_replies
    UNION ALL
    SELECT walk_id, step + 1, next_request
    FROM made
    JOIN health_replies USING (walk_id, request)
    WHERE next_request IS NOT NULL AND step < 100
)
SELECT walk_id, step, request,
       CASE
           WHEN is_failure THEN coalesce(document ->> 'status', 'error')
           WHEN is_page THEN '200'
           ELSE 'unreadable'
       END AS status,
       if(is_page, json_array_length(document, '$.results'), 0)::BIGINT AS row_count,
       CASE
           WHEN is_failure THEN document ->> 'error'
           WHEN is_page THEN 'page=' || (document ->> 'page')
       END AS detail,
       arg_max(if(next_request IS NOT NULL, 'loop', if(is_page, 'complete', 'broken')), step)
           OVER (PARTITION BY walk_id) AS outcome
FROM made
LEFT JOIN health_replies USING (walk_id, request)
