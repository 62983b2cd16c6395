SELECT rank() OVER (ORDER BY company_name NULLS LAST, country NULLS LAST) AS sort_rank,
    company_name, country, web_address, created_by AS company_created_by, refreshed_at AS data_refreshed_on
FROM counterparties
WHERE extract_name = 'company'
