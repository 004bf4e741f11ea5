SELECT region, segment, product_name,
       sum(coalesce(usd, 0))::DOUBLE AS arr_usd,
       count(*) AS active_lines,
       count(DISTINCT account_id) AS accounts
FROM (
    SELECT account_id, usd, coalesce(COLUMNS('^(region|segment|product_name)$'), 'Unknown')
    FROM priced_terms
    LEFT JOIN clean_accounts USING (account_id)
    WHERE day = DATE '2026-06-30'
)
GROUP BY CUBE (region, segment, product_name)
HAVING count(*) > 0
