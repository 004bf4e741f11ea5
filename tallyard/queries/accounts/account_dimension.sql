SELECT *,
       (SELECT account_name FROM clean_accounts WHERE account_id = account.parent_account_id)
           AS parent_account_name,
       (SELECT account_name FROM clean_accounts WHERE account_id = place.root_account_id)
           AS root_account_name
FROM clean_accounts AS account
LEFT JOIN account_hierarchy AS place USING (account_id)
