SELECT trim(COLUMNS('_id$|^opportunity_'), ' '),
       amount,
       trim(currency, ' ') AS currency,
       created_date,
       close_date,
       trim(stage_name, ' ') AS stage_name,
       is_closed,
       is_won,
       trim(COLUMNS('forecast_category|lead_source'), ' '),
       (amount > 0) IS TRUE AS is_monetary_valid
FROM crm_opportunities
