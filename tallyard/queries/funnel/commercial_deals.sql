-- The reported deals, marked by the headline figures that they enter.
SELECT *,
       (created_date <= DATE '2026-06-30') IS TRUE
           AND (state_closed_date <= DATE '2026-06-30') IS NOT TRUE AS is_open,
       is_open AND opportunity_type IN ('New Business', 'Expansion') AS is_open_growth,
       opportunity_type = 'New Business' AND is_won
           AND date_trunc('quarter', resolved_close_date) = DATE '2026-04-01' AS is_booking,
       opportunity_type = 'New Business' AND is_closed
           AND resolved_close_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' AS is_decision
FROM enrich_opportunities
WHERE is_commercial_account
