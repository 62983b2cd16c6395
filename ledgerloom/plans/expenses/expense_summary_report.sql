SELECT
    coalesce(er_number, '-') AS er_number,
    coalesce(business_unit, '-') AS business_unit,
    coalesce(division_name, '-') AS division_name,
    coalesce(employee_department, '-') AS employee_department,
    coalesce(manager_name, '-') AS manager_name,
    coalesce(fa_name, '-') AS fa_name,
    coalesce(employee_name, '-') AS employee_name,
    coalesce(employee_title, '-') AS employee_title,
    coalesce(employee_country, '-') AS employee_country,
    coalesce(employee_number, '-') AS employee_number,
    coalesce(submit_date::VARCHAR, '-') AS submit_date,
    coalesce(total_authorized_amount, '-') AS total_authorized_amount,
    coalesce(total_authorized_currency, '-') AS total_authorized_currency,
    coalesce(exported_date::VARCHAR, '-') AS exported_date,
    sum(approved_amount_usd)::DECIMAL(28, 2) AS approved_amount_usd
FROM ${expense_detail_report}
GROUP BY ALL
