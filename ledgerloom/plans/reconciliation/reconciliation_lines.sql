-- One row per reconciliation, with what it has of each measure.
SELECT * EXCLUDE (measure_name, measure_value, amount),
    count(*) FILTER (measure_name = 'Balance Amount') AS balance_rows,
    max(measure_value) FILTER (measure_name = 'Balance Amount') AS balance_text,
    max(amount) FILTER (measure_name = 'Balance Amount') AS balance_amount,
    count(*) FILTER (measure_name = 'Rejects') AS rejects_rows,
    max(measure_value) FILTER (measure_name = 'Rejects') AS rejects_text
FROM ${reconciliation_rows}
GROUP BY ALL
