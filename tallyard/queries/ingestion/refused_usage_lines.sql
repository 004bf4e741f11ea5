SELECT file_name, line_id, status, line_text
FROM stream_land_usage_log
JOIN usage_log_lines USING (file_name, line_id)
WHERE status <> 'landed'
