SELECT *,
       (NOT is_deleted AND account_name IS NOT NULL AND domain IS NOT NULL AND NOT is_internal_test)
           IS TRUE AS is_commercial_account
FROM (
    SELECT trim(account_id, ' ') AS account_id,
           trim(account_name, ' ') AS account_name,
           lower(trim(domain, ' ')) AS domain,
           nullif(trim(region, ' '), '') AS region,
           nullif(trim(segment, ' '), '') AS segment,
           nullif(trim(industry, ' '), '') AS industry,
           trim(owner_user_id, ' ') AS owner_user_id,
           date_trunc('second', make_timestamp(epoch_us(created_at))) AS created_at,
           is_deleted,
           nullif(trim(parent_account_id, ' '), '') AS parent_account_id,
           trim(billing_currency, ' ') AS billing_currency,
           (lower(trim(domain, ' ')) IN ('example.test', 'ourco.example')
               OR regexp_matches(lower(account_name), 'test|demo|do not use|internal'))
               IS TRUE AS is_internal_test
    FROM crm_accounts
)
