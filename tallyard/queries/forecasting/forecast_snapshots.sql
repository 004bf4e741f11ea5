SELECT DISTINCT ON (snapshot_date, deal.opportunity_id)
       snapshot_date, deal.opportunity_id, account_id,
       coalesce(to_stage, '1-Discovery') AS stage_asof,
       coalesce(moved_at, created_date::TIMESTAMP) AS stage_changed_at
FROM crm_opportunities AS deal
JOIN crm_accounts USING (account_id)
LEFT JOIN first_closings USING (opportunity_id)
JOIN (SELECT last_day(DATE '2024-06-01' + to_months(3 * range::INT)) AS snapshot_date FROM range(9))
    ON created_date <= snapshot_date
LEFT JOIN (SELECT *, make_timestamp(epoch_us(changed_at)) AS moved_at FROM crm_stage_history) AS move
    ON move.opportunity_id = deal.opportunity_id AND moved_at <= snapshot_date
WHERE opportunity_type IN ('New Business', 'Expansion')
  AND amount > 0
  AND (is_closed IS NOT TRUE OR coalesce(first_closed_at, close_date) > snapshot_date)
  AND (
      is_deleted
      OR domain IN ('example.test', 'ourco.example')
      OR regexp_matches(lower(account_name), 'do not use|internal')
      OR list_has_any(regexp_split_to_array(lower(account_name), '[^\pL\pN_]'), ['test', 'demo'])
  ) IS NOT TRUE
ORDER BY moved_at DESC, history_id DESC
