SELECT account_id,
       sum(usd)::DOUBLE AS arr_usd,
       count(*) AS active_lines,
       min(effective_end_date) AS next_contract_event_date
FROM priced_terms
WHERE day = DATE '2026-06-30'
GROUP BY ALL
