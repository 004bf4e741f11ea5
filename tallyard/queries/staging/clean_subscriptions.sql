SELECT trim(COLUMNS('^(subscription|account)_id'), ' '),
       nullif(trim(source_opportunity_id, ' '), '') AS source_opportunity_id,
       trim(product_name, ' ') AS product_name,
       arr,
       trim(currency, ' ') AS currency,
       term_start_date,
       term_end_date,
       trim(COLUMNS('billing_frequency|status'), ' '),
       nullif(trim(replaced_by_subscription_id, ' '), '') AS replaced_by_subscription_id
FROM billing_subscriptions
