WITH expected AS (
    SELECT account_id,
           unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE
               AS month
    FROM (SELECT account_id FROM clean_health_snapshots UNION SELECT account_id FROM account_arr)
    WHERE account_id IS NOT NULL
)
SELECT account_id,
       count(scored)::INT AS scored_months,
       string_agg(strftime(month, '%Y-%m'), ',' ORDER BY month) FILTER (scored IS NULL)
           AS missing_months,
       max(month) FILTER (scored) AS last_scored_month,
       (account_id IN (SELECT account_id FROM account_arr)) IS TRUE AS has_active_terms
FROM expected
LEFT JOIN (
    SELECT DISTINCT account_id, date_trunc('month', snapshot_month)::DATE AS month, true AS scored
    FROM clean_health_snapshots
) USING (account_id, month)
GROUP BY 1
HAVING scored_months < 12
