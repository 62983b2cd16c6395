SELECT pull_id, page_no, row_no,
    texts['ER Number'] AS er_number,
    texts['Business Unit'] AS business_unit,
    texts['Division Name'] AS division_name,
    texts['Employee Department'] AS employee_department,
    texts['Manager Name'] AS manager_name,
    texts['FA Name'] AS fa_name,
    texts['Employee Name'] AS employee_name,
    texts['Employee Title'] AS employee_title,
    texts['Employee Country'] AS employee_country,
    texts['Employee Number'] AS employee_number,
    times['Submit Date'] AS submit_date,
    texts['Total Authorized Amount'] AS total_authorized_amount,
    texts['Total Authorized Currency'] AS total_authorized_currency,
    times['Exported Date'] AS exported_date,
    texts['Expense Type'] AS expense_type,
    times['Expense Date'] AS expense_date,
    texts['Merchant'] AS merchant,
    texts['Business Purpose'] AS business_purpose,
    usd AS approved_amount_usd
FROM ${expense_lines}
WHERE submitted BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
