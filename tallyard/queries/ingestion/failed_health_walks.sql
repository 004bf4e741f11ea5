SELECT walk_id, if(outcome = 'complete', 'bad_record', outcome) AS reason
FROM cursor_chain
ANTI JOIN load_health_responses USING (walk_id)
GROUP BY walk_id, outcome
HAVING outcome <> 'complete' OR sum(row_count) > 0
