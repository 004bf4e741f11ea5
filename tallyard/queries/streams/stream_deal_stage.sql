SELECT opportunity_id,
       count(*) AS transitions,
       last(to_stage ORDER BY changed_at, history_id) AS stage_asof,
       max(changed_at) AS stage_changed_at,
       first(to_stage ORDER BY changed_at, history_id) FILTER (closes) AS first_close_stage,
       min(changed_at) FILTER (closes) AS first_closed_at
FROM (SELECT *, to_stage IN ('5-Closed Won', '6-Closed Lost') AS closes FROM clean_stage_history)
WHERE opportunity_id IS NOT NULL AND changed_at < DATE '2026-07-01'
GROUP BY 1
