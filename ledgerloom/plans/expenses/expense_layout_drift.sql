SELECT nullif(regexp_extract_all(schema_xml, '[\s:]columnHeading="([^"]*)"', 1), []) AS headings,
    count(DISTINCT pull_id) AS pull_count, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    if(headings IS NULL, NULL, list_filter([
        'ER Number', 'Business Unit', 'Division Name', 'Employee Department', 'Manager Name', 'FA Name',
        'Employee Name', 'Employee Title', 'Employee Country', 'Employee Number', 'Submit Date',
        'Total Authorized Amount', 'Total Authorized Currency', 'Exported Date', 'Expense Type', 'Expense Date',
        'Merchant', 'Business Purpose', 'Approved Amount (USD)'
    ], lambda heading: heading NOT IN headings)) AS missing_headings,
    headings IS NOT NULL AS is_readable
FROM expense_pages
GROUP BY headings
