SELECT domain,
       count(*) AS accounts,
       count(*) FILTER (is_commercial_account) AS commercial_accounts,
       count(*) FILTER (own_usd > 0) AS paying_accounts,
       sum(own_usd)::DOUBLE AS arr_usd,
       min(account_id) AS first_account_id
FROM valued_accounts
GROUP BY 1
HAVING accounts >= 2
