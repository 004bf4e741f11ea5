WITH windowed AS (
    SELECT *,
           event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-09' AS pre,
           event_date BETWEEN DATE '2026-03-10' AND DATE '2026-03-31' AS incident,
           event_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-09' AS post,
           unnest(['all', 'event_name', 'region']) AS slice_kind,
           unnest(['all', event_name, region]) AS label
    FROM past_events
    LEFT JOIN clean_accounts USING (account_id)
),
observed AS (
    SELECT nullif(count(DISTINCT event_date) FILTER (pre), 0) AS pre_days,
           nullif(count(DISTINCT event_date) FILTER (incident), 0) AS incident_days,
           nullif(count(DISTINCT event_date) FILTER (post), 0) AS post_days
    FROM windowed
),
per_day AS (
    SELECT slice_kind,
           coalesce(nullif(label, ''), 'Unknown') AS slice_value,
           count(*) FILTER (pre) / (SELECT pre_days FROM observed) AS pre_daily_events,
           count(*) FILTER (incident) / (SELECT incident_days FROM observed)
               AS incident_daily_events,
           count(*) FILTER (post) / (SELECT post_days FROM observed) AS post_daily_events,
           count(*) FILTER (incident) AS captured,
           (SELECT coalesce(incident_days, 0) FROM observed) AS days
    FROM windowed
    WHERE pre OR incident OR post
    GROUP BY 1, 2
)
SELECT * EXCLUDE (captured, days),
       (pre_daily_events + post_daily_events) / 2 * days AS expected_events,
       expected_events - captured AS missing_events,
       missing_events / nullif(expected_events, 0) AS capture_loss
FROM per_day
