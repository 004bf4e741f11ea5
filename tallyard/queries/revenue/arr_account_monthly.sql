SELECT day AS snapshot_date,
       account_id,
       sum(usd)::DOUBLE AS arr_usd,
       count(*) AS active_subscription_lines
FROM priced_terms
GROUP BY ALL
