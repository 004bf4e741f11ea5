SELECT trim(COLUMNS('history_id|opportunity_id'), ' '),
       nullif(trim(from_stage, ' '), '') AS from_stage,
       trim(to_stage, ' ') AS to_stage,
       date_trunc('second', make_timestamp(epoch_us(changed_at))) AS changed_at,
       trim(changed_by_user_id, ' ') AS changed_by_user_id
FROM crm_stage_history
