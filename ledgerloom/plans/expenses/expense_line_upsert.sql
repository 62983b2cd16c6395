SELECT line_item_id, texts['ER Number'] AS er_number, texts['Submit Date'] AS submit_date,
    texts['Exported Date'] AS exported_date, usd AS approved_usd,
    min(fetched_at) OVER (PARTITION BY line_item_id) AS first_fetched_at,
    max(fetched_at) OVER (PARTITION BY line_item_id) AS last_fetched_at
FROM (SELECT *, texts['Line Item Id'] AS line_item_id FROM ${expense_lines})
WHERE line_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY (fetched_at, pull_id, page_no, row_no) DESC) = 1
