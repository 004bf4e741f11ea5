SELECT term.*,
       successor.term_start_date AS replacement_start_date,
       if(replacement_start_date < term.term_end_date, replacement_start_date, term.term_end_date)
           AS effective_end_date
FROM clean_subscriptions AS term
LEFT JOIN clean_subscriptions AS successor
    ON successor.subscription_id = term.replaced_by_subscription_id
