SELECT opportunity_id,
       coalesce(to_stage, if(NOT is_closed AND moves IS NULL, stage_name, '1-Discovery'))
           AS stage_asof,
       changed_at::DATE AS stage_asof_changed_date,
       coalesce(moves, 0) AS history_rows
FROM clean_opportunities
LEFT JOIN (
    SELECT opportunity_id, count(*) AS moves FROM clean_stage_history GROUP BY ALL
) USING (opportunity_id)
LEFT JOIN (
    SELECT DISTINCT ON (opportunity_id) *
    FROM clean_stage_history
    WHERE changed_at::DATE <= DATE '2026-06-30'
    ORDER BY changed_at DESC, history_id DESC
) USING (opportunity_id)
