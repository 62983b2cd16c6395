SELECT ap_vendor_number, upper(regexp_replace(ap_invoice_number, '[^A-Za-z0-9]', '', 'g')) AS invoice_key,
    list_sort(list(DISTINCT je_number)) AS je_numbers, list_sort(list(DISTINCT ap_invoice_number)) AS invoice_numbers,
    count(*) AS line_count, sum(usd)::DECIMAL(28, 2) AS usd_total
FROM ${usd_lines}
WHERE ap_vendor_number IS NOT NULL AND je_number IS NOT NULL AND invoice_key != ''
GROUP BY ALL
HAVING count(DISTINCT je_number) > 1
