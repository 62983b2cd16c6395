-- One row per expense line, with its texts and times by heading.
SELECT * EXCLUDE (amount), times['Submit Date']::DATE AS submitted,
    if(regexp_full_match(amount, '-?[0-9]{1,15}([.][0-9]+)?'), try_cast(amount AS DECIMAL(18, 2)), NULL) AS usd
FROM (
    SELECT pull_id, page_no, row_no, fetched_at,
        map_from_entries(list((heading, text_value))) AS texts,
        map_from_entries(list((heading, time_value))) AS times,
        max(text_value) FILTER (heading = 'Approved Amount (USD)') AS amount
    FROM ${expense_cells}
    GROUP BY ALL
)
