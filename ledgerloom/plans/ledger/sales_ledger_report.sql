SELECT union_source AS source,
    * EXCLUDE (source_file, row_ord, fiscal_year, union_source, measure_name, measure_value, amount),
    max(amount) FILTER (measure_name = 'Transactional Amount') AS transactional_amount,
    max(amount) FILTER (measure_name = 'Functional Amount') AS functional_amount,
    max(amount) FILTER (measure_name = 'Reporting USD Amount') AS reporting_usd_amount
FROM ${journal_rows}
WHERE fiscal_year = (
    SELECT fiscal_year FROM fiscal_calendar
    WHERE calendar_date = '2024-11-29' AND day_name = 'Friday' AND fiscal_week_of_month = 1
)
GROUP BY ALL
HAVING count(*) FILTER (measure_name = 'Transactional Amount') < 2
    AND count(*) FILTER (measure_name = 'Functional Amount') < 2
    AND count(*) FILTER (measure_name = 'Reporting USD Amount') < 2
    AND count(measure_value) FILTER (
        amount IS NULL AND measure_name IN ('Transactional Amount', 'Functional Amount', 'Reporting USD Amount')
    ) = 0
