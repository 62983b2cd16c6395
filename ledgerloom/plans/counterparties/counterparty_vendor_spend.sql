WITH companies AS (
    SELECT regexp_replace(lower(company_name), '\PL', '', 'g') AS name_key,
        min(company_name) FILTER (extract_name = 'company') AS least_name,
        count(DISTINCT contract_number) FILTER (extract_name = 'contract') AS contract_count
    FROM counterparties
    GROUP BY ALL
)
SELECT name_key, least_name AS company_name, contract_count, count(usd) AS line_count,
    coalesce(sum(usd), 0)::DECIMAL(28, 2) AS usd_total
FROM companies
LEFT JOIN ${usd_lines} ON name_key = regexp_replace(lower(ap_vendor_name), '\PL', '', 'g')
WHERE least_name IS NOT NULL AND name_key != ''
GROUP BY ALL
