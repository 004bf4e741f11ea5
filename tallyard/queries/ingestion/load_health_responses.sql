SELECT walk_id,
       row_number() OVER (PARTITION BY walk_id ORDER BY step, position) AS arrival_no,
       result ->> 'snapshot_id' AS snapshot_id,
       result ->> 'account_id' AS account_id,
       try_cast(regexp_extract(result ->> 'snapshot_month', '^\d{4}-\d\d-\d\d$') AS DATE)
           AS snapshot_month,
       try_cast(result ->> 'health_score' AS DOUBLE) AS health_score,
       result ->> 'csm_user_id' AS csm_user_id,
       result ->> 'renewal_risk' AS renewal_risk,
       trunc(try_cast(result ->> 'open_tickets' AS DOUBLE))::INT AS open_tickets,
       (document ->> 'page')::INT AS source_page,
       request AS source_request
FROM (
    SELECT walk_id, step, request, document,
           unnest(json_extract(document, '$.results[*]')) AS result,
           unnest(range(row_count)) AS position
    FROM cursor_chain
    JOIN health_replies USING (walk_id, request)
    WHERE outcome = 'complete' AND is_page
)
QUALIFY bool_and((
    list_has_all(
        json_keys(result),
        ['snapshot_id', 'account_id', 'snapshot_month', 'csm_user_id', 'renewal_risk']
    )
    AND json_type(result, '$.health_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(result, '$.open_tickets') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
) IS TRUE) OVER (PARTITION BY walk_id)
