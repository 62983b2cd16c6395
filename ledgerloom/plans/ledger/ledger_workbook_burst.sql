WITH lines AS (
    SELECT coalesce(budget_owner, '-') AS budget_owner, union_source AS sheet_name, row_ord, amount
    FROM ${usd_lines}
    WHERE fiscal_year = 2024 AND union_source IN ('AP', 'GL')
)
SELECT budget_owner, sheet_name, if(count(row_ord) > 0, 'union_source', 'No Data Available') AS first_heading,
    count(row_ord) AS data_rows, sum(amount)::DECIMAL(28, 2) AS usd_total
FROM (SELECT DISTINCT budget_owner, unnest(['AP', 'GL']) AS sheet_name FROM lines)
LEFT JOIN lines USING (budget_owner, sheet_name)
GROUP BY budget_owner, sheet_name
