-- Only the last run of each quarter leaves rows in the store.
WITH last_runs (run_date, window_start, window_end) AS (
    VALUES (DATE '2024-07-02', DATE '2024-04-01', DATE '2024-06-30'),
        (DATE '2024-10-02', DATE '2024-07-01', DATE '2024-09-30'),
        (DATE '2024-11-16', DATE '2024-10-01', DATE '2024-11-15')
)
SELECT window_start, window_end, coalesce(texts['ER Number'], '-') AS er_number, count(*) AS line_count,
    sum(usd)::DECIMAL(28, 2) AS approved_usd
FROM ${expense_lines}
JOIN last_runs ON submitted BETWEEN window_start AND window_end AND fetched_at::DATE < run_date
GROUP BY ALL
