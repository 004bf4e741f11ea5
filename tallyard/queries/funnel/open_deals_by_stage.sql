SELECT stage_asof,
       coalesce(
           list_position(['1-Discovery', '2-Qualified', '3-Proposal', '4-Negotiation'], stage_asof),
           99
       ) AS stage_order,
       count(*) AS opportunity_count,
       sum(usd) AS open_usd,
       sum(if(opportunity_type = 'New Business', usd, 0)) AS new_business_usd,
       sum(if(opportunity_type = 'Expansion', usd, 0)) AS expansion_usd
FROM (SELECT *, if(amount > 0, amount_usd_asof, 0) AS usd FROM commercial_deals)
WHERE is_open_growth
GROUP BY stage_asof
