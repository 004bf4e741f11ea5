-- The ids from its root down to each account.
WITH RECURSIVE downwards AS (
    SELECT account_id, [account_id] AS ids FROM clean_accounts WHERE parent_account_id IS NULL
    UNION ALL
    SELECT child.account_id, list_append(ids, child.account_id)
    FROM downwards
    JOIN clean_accounts AS child ON parent_account_id = downwards.account_id
)
SELECT * FROM downwards
