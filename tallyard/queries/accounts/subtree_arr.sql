SELECT head.account_id,
       head.ids[1] AS root_account_id,
       sum(if(member.account_id = head.account_id, own_usd, 0))::DOUBLE AS own_arr_usd,
       sum(own_usd)::DOUBLE AS subtree_arr_usd,
       count(*) AS subtree_accounts,
       count(*) FILTER (own_usd > 0) AS paying_accounts
FROM account_lineage AS member
JOIN valued_accounts USING (account_id)
JOIN account_lineage AS head
    ON head.ids[1] = member.ids[1] AND list_contains(member.ids, head.account_id)
GROUP BY 1, 2
