SELECT stage, next_stage,
       count(*) AS visits,
       count(DISTINCT opportunity_id) AS deals,
       count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share,
       avg(seconds) / 86400 AS mean_days
FROM (
    SELECT opportunity_id,
           to_stage AS stage,
           lead(to_stage) OVER in_time AS next_stage,
           epoch(lead(changed_at) OVER in_time) - epoch(changed_at) AS seconds
    FROM clean_stage_history
    SEMI JOIN commercial_deals USING (opportunity_id)
    WHERE to_stage IS NOT NULL AND changed_at::DATE <= DATE '2026-06-30'
    WINDOW in_time AS (PARTITION BY opportunity_id ORDER BY changed_at, history_id)
)
GROUP BY 1, 2
