SELECT rate_date, trim(currency, ' ') AS currency, rate_to_usd::DECIMAL(20, 6) AS rate_to_usd
FROM fx_rates_daily
