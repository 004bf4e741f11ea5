SELECT opportunity_id,
       if(count(*) = 2, 'other_stage', max(side) || '_only') AS difference,
       max(stage_asof) FILTER (side = 'reporting') AS reported_stage,
       max(stage_asof) FILTER (side = 'forecast') AS forecast_stage
FROM (
    SELECT 'reporting' AS side, opportunity_id, stage_asof FROM commercial_deals WHERE is_open_growth
    UNION ALL
    SELECT 'forecast', trim(opportunity_id, ' '), trim(stage_asof, ' ')
    FROM forecast_snapshots
    WHERE snapshot_date = DATE '2026-06-30'
)
GROUP BY 1
HAVING count(*) = 1 OR reported_stage IS DISTINCT FROM forecast_stage
