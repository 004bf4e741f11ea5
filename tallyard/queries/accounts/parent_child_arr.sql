SELECT child.account_id AS child_id,
       child.account_name AS child_name,
       parent.account_id AS parent_id,
       parent.account_name AS parent_name,
       parent.own_usd::DOUBLE AS parent_arr_usd,
       child.own_usd::DOUBLE AS child_arr_usd,
       child.is_deleted AS child_is_deleted
FROM valued_accounts AS child
JOIN valued_accounts AS parent ON parent.account_id = child.parent_account_id
