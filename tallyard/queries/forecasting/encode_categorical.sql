WITH cells AS (
    SELECT snapshot_date, opportunity_id, split,
           unnest([1, 2, 3, 4, 5]) AS feature,
           unnest([stage_asof, opportunity_type, lead_source, region, segment]) AS level
    FROM forecast_panel
),
levels AS (
    SELECT feature, level,
           (row_number() OVER (ORDER BY feature, level) - 1)::INT AS slot,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level) = 1 AS is_fill
    FROM cells
    WHERE split = 'train' AND level IS NOT NULL
    GROUP BY 1, 2
)
SELECT snapshot_date, opportunity_id,
       max(slot) FILTER (cells.feature = 1) AS stage_asof_slot,
       max(slot) FILTER (cells.feature = 2) AS opportunity_type_slot,
       max(slot) FILTER (cells.feature = 3) AS lead_source_slot,
       max(slot) FILTER (cells.feature = 4) AS region_slot,
       max(slot) FILTER (cells.feature = 5) AS segment_slot,
       (SELECT count(*)::INT FROM levels) AS width
FROM cells
LEFT JOIN levels
    ON levels.feature = cells.feature AND coalesce(levels.level = cells.level, is_fill)
GROUP BY 1, 2
