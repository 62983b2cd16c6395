WITH vendors AS (
    SELECT fiscal_year, coalesce(budget_owner, '-') AS budget_owner, ap_vendor_number,
        min(ap_vendor_name) AS vendor_name,
        count(DISTINCT ap_invoice_number) AS invoice_count, sum(usd)::DECIMAL(28, 2) AS usd_total
    FROM ${usd_lines}
    WHERE ap_vendor_number IS NOT NULL
    GROUP BY ALL
)
SELECT fiscal_year, budget_owner,
    (row_number() OVER (PARTITION BY fiscal_year, budget_owner ORDER BY usd_total DESC, ap_vendor_number))::INT
        AS vendor_rank,
    ap_vendor_number, vendor_name, invoice_count, usd_total,
    (sum(usd_total) OVER (PARTITION BY fiscal_year, budget_owner))::DECIMAL(28, 2) AS owner_usd_total
FROM vendors
QUALIFY vendor_rank <= 5
