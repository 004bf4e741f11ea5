SELECT snapshot_date, sum(arr_usd) AS arr_usd, count(*) AS active_accounts
FROM arr_account_monthly
GROUP BY ALL
