-- The rows that each known source defect affects.
SELECT *
FROM (VALUES
    ('nonpositive_amount', (SELECT count(*) FILTER (amount <= 0) FROM clean_opportunities)),
    ('close_before_create',
        (SELECT count(*) FILTER (close_date < created_date) FROM clean_opportunities)),
    ('amended_terms', (SELECT count(replaced_by_subscription_id) FROM clean_subscriptions)),
    ('future_events',
        (SELECT count(DISTINCT event_id) FILTER (event_ts >= TIMESTAMPTZ '2026-07-01 00:00:00+00')
         FROM product_usage_events)),
    ('future_active_successors',
        (SELECT count(*) FILTER (reason = 'future_active_successor') FROM billing_escalations)),
    ('duplicate_events',
        (SELECT coalesce(sum(deliveries - unique_events), 0)::BIGINT FROM duplicate_delivery_rate)),
    ('duplicate_snapshots',
        (SELECT count(*) FILTER (copies > 1)
         FROM (SELECT count(*) AS copies FROM cs_health_snapshots GROUP BY snapshot_id))),
    ('rate_limits', (SELECT count(*) FILTER (status = '429') FROM cursor_chain)),
    ('shared_domains', (SELECT coalesce(sum(accounts), 0)::BIGINT FROM shared_domain_groups)),
    ('future_transitions',
        (SELECT count(*) FILTER (changed_at >= DATE '2026-07-01') FROM clean_stage_history)),
    ('currency_mismatch',
        (SELECT count(*) FILTER (reason = 'currency_mismatch') FROM deal_quarantine)),
    ('missing_region', (SELECT count(*) - count(region) FROM clean_accounts)),
    ('missing_segment', (SELECT count(*) - count(segment) FROM clean_accounts)),
    ('missing_history', (SELECT count(*) FILTER (history_rows = 0) FROM deal_stage_as_of)),
    ('incomplete_health',
        (SELECT count(*) FILTER (months < 12)
         FROM (
             SELECT count(DISTINCT snapshot_month) AS months
             FROM clean_health_snapshots
             GROUP BY account_id
         )))
) AS counts (issue, affected_rows)
