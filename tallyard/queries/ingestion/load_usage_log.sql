SELECT * EXCLUDE (status)
FROM stream_land_usage_log
QUALIFY bool_and(status = 'landed') OVER (PARTITION BY file_name)
