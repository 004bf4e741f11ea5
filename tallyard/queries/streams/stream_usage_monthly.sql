SELECT * FROM usage_account_monthly
