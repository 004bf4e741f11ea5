SELECT (row_number() OVER (ORDER BY round(parent_arr_usd + child_arr_usd, 7) DESC, child_id))::INT
           AS pair_rank,
       parent_id, parent_name, child_id, child_name, child_is_deleted,
       parent_arr_usd + child_arr_usd AS pair_arr_usd
FROM parent_child_arr
QUALIFY pair_rank <= 10
