SELECT pull_id, page_no, row_no, field_no, heading, text_value, heading ILIKE '%date%' AS is_date,
    if(is_date, time_value, NULL) AS time_value
FROM ${expense_cells}
WHERE heading != 'Line Item Id'
