SELECT account_id,
       ids[1] AS root_account_id,
       (len(ids) - 1)::INT AS hierarchy_depth,
       array_to_string(ids, ' > ') AS hierarchy_path
FROM account_lineage
