SELECT date_trunc('quarter', submitted)::DATE AS quarter_start, coalesce(texts['Business Unit'], '-') AS business_unit,
    coalesce(texts['ER Number'], '-') AS er_number, count(*) AS line_count, sum(usd)::DECIMAL(28, 2) AS approved_usd,
    max(fetched_at) AS last_fetched_at
FROM ${expense_lines}
WHERE submitted IS NOT NULL
GROUP BY ALL
