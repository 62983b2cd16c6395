SELECT days.calendar_date AS run_date, 'reconciliation' AS job_name, min(closes.month_id) AS period_value
FROM fiscal_calendar AS days
JOIN fiscal_calendar AS closes ON closes.close_day_1 + 1 = days.calendar_date AND closes.load_flag = 'Y'
GROUP BY 1
UNION ALL
SELECT calendar_date, 'sales_ledger', fiscal_year::VARCHAR
FROM fiscal_calendar
WHERE day_name = 'Friday' AND fiscal_week_of_month = 1
UNION ALL
SELECT calendar_date, 'expenses', concat(date_trunc('quarter', calendar_date - 1)::DATE, ' to ', calendar_date - 1)
FROM fiscal_calendar
WHERE day(calendar_date) IN (1, 16)
