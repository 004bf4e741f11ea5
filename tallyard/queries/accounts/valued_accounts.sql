-- Every account with its own ARR, 0 without any.
SELECT account.*, coalesce(arr_usd, 0)::DECIMAL(30, 8) AS own_usd
FROM clean_accounts AS account
LEFT JOIN account_arr USING (account_id)
