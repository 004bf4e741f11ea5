SELECT account_id, product_name, count(*) AS pairs
FROM overlapping_terms
GROUP BY ALL
