WITH filled AS (
    SELECT *, coalesce(x, median(x) FILTER (split = 'train') OVER (PARTITION BY feature)) AS y
    FROM (
        SELECT snapshot_date, opportunity_id, split,
               unnest([1, 2, 3]) AS feature,
               unnest([log_amount, age_days, stage_age_days]) AS x
        FROM forecast_panel
    )
),
scaled AS (
    SELECT *, (y - mean) / if(deviation = 0, 1, deviation) AS z
    FROM filled
    LEFT JOIN (
        SELECT feature, avg(y) AS mean, stddev_pop(y) AS deviation
        FROM filled
        WHERE split = 'train'
        GROUP BY 1
    ) USING (feature)
)
SELECT snapshot_date, opportunity_id, split,
       max(z) FILTER (feature = 1) AS z_log_amount,
       max(z) FILTER (feature = 2) AS z_age_days,
       max(z) FILTER (feature = 3) AS z_stage_age_days
FROM scaled
GROUP BY 1, 2, 3
