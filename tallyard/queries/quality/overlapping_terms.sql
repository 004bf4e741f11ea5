SELECT one.subscription_id AS first_subscription_id,
       other.subscription_id AS second_subscription_id,
       account_id,
       product_name,
       greatest(one.term_start_date, other.term_start_date) AS overlap_start,
       least(one.effective_end_date, other.effective_end_date) AS overlap_end
FROM effective_terms AS one
JOIN effective_terms AS other USING (account_id, product_name)
WHERE first_subscription_id < second_subscription_id
  AND one.term_start_date < other.effective_end_date
  AND other.term_start_date < one.effective_end_date
