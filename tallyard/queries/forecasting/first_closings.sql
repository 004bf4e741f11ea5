-- When each deal first moved into a closed stage, by the stored values.
SELECT opportunity_id, min(make_timestamp(epoch_us(changed_at))) AS first_closed_at
FROM crm_stage_history
WHERE to_stage IN ('5-Closed Won', '6-Closed Lost')
GROUP BY 1
