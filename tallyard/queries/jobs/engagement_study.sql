WITH windows AS (
    SELECT avg(event_count) FILTER (day BETWEEN '03-01' AND '03-09') AS pre,
           avg(event_count) FILTER (day BETWEEN '03-10' AND '03-31') AS incident,
           count(*) FILTER (day BETWEEN '03-10' AND '03-31') AS incident_days,
           avg(event_count) FILTER (day BETWEEN '04-01' AND '04-09') AS post,
           avg(event_count) FILTER (day < '03-01') AS jan_feb,
           avg(event_count) FILTER (day >= '04-01') AS apr_jun
    FROM (SELECT *, strftime(event_date, '%m-%d') AS day FROM engagement_daily)
    WHERE year(event_date) = 2026
),
tenths AS (
    SELECT round_even(round(10 * COLUMNS(*), 6), 0) / 10
    FROM (
        SELECT *,
               100 - 200 * incident / (pre + post) AS loss,
               100 * apr_jun / jan_feb - 100 AS change
        FROM windows
    )
)
SELECT pre AS pre_daily_events,
       incident AS incident_daily_events,
       post AS post_daily_events,
       loss AS capture_loss_pct,
       (
           SELECT round_even(round(((pre + post) / 2 - incident) * incident_days, 6), 0)::BIGINT
           FROM windows
       ) AS missing_events,
       jan_feb AS jan_feb_daily_events,
       apr_jun AS apr_jun_daily_events,
       change AS apr_jun_vs_jan_feb_pct,
       (SELECT count(*) FROM reengagement_shortlist) AS targeted_accounts,
       (
           SELECT round_even(round(100 * coalesce(sum(arr_usd), 0), 5), 0) / 100
           FROM reengagement_shortlist
       ) AS targeted_arr_usd
FROM tenths
