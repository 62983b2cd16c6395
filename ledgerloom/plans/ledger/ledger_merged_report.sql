WITH padded AS (
    SELECT * REPLACE (
        repeat('0', 5 - length(business_unit_id)) || business_unit_id AS business_unit_id,
        repeat('0', 5 - length(account)) || account AS account,
        repeat('0', 5 - length(department)) || department AS department,
        repeat('0', 5 - length(product)) || product AS product,
        repeat('0', 5 - length(business_line_id)) || business_line_id AS business_line_id,
        repeat('0', 5 - length(affiliate)) || affiliate AS affiliate
    )
    FROM ${journal_rows}
)
SELECT fiscal_year, union_source AS source,
    * EXCLUDE (source_file, row_ord, fiscal_year, union_source, measure_name, measure_value, amount),
    (sum(amount) FILTER (measure_name = 'Transactional Amount'))::DECIMAL(28, 2) AS transactional_amount,
    (sum(amount) FILTER (measure_name = 'Functional Amount'))::DECIMAL(28, 2) AS functional_amount,
    (sum(amount) FILTER (measure_name = 'Reporting USD Amount'))::DECIMAL(28, 2) AS reporting_usd_amount,
    count(*) AS source_rows
FROM padded
GROUP BY ALL
