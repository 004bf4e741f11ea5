-- Every effective term on every day of the last year that it covers.
SELECT term.*, day
FROM effective_terms AS term
JOIN (SELECT DATE '2025-06-30' + range::INT AS day FROM range(366))
    ON day >= term_start_date AND day < effective_end_date
