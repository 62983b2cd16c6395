WITH windows AS (
    SELECT date_trunc('quarter', calendar_date)::DATE AS window_start, calendar_date AS window_end
    FROM fiscal_calendar
    WHERE day(calendar_date + 1) IN (1, 16)
)
SELECT window_start, window_end, coalesce(texts['Business Unit'], '-') AS business_unit, count(*) AS line_count,
    count(DISTINCT texts['ER Number']) AS report_count, sum(usd)::DECIMAL(28, 2) AS approved_usd,
    count(*) FILTER (fetched_at::DATE > window_end) AS late_lines
FROM ${expense_lines}
JOIN windows ON submitted BETWEEN window_start AND window_end
GROUP BY ALL
