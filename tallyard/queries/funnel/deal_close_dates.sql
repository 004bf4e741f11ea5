SELECT opportunity_id,
       to_stage AS first_close_stage,
       changed_at::DATE AS first_close_transition_date,
       if(close_date >= created_date, close_date, changed_at::DATE) AS resolved_close_date,
       coalesce(changed_at::DATE, if(is_closed AND close_date >= created_date, close_date, NULL))
           AS state_closed_date
FROM clean_opportunities
LEFT JOIN (
    SELECT DISTINCT ON (opportunity_id) *
    FROM clean_stage_history
    WHERE to_stage IN ('5-Closed Won', '6-Closed Lost')
    ORDER BY changed_at NULLS FIRST, history_id
) USING (opportunity_id)
