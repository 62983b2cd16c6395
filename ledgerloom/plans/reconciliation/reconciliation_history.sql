WITH runs AS (
    SELECT close_day_1 + INTERVAL 30 HOUR AS run_ts, min(month_id) AS month_id
    FROM fiscal_calendar
    WHERE load_flag = 'Y' AND close_day_1 + 1 IN (SELECT calendar_date FROM fiscal_calendar)
    GROUP BY ALL
)
SELECT run_ts, month_id,
    concat('Reconciliations_', month_id, '_', strftime(run_ts, '%Y-%m-%d_%H_%M_%S'), '.xlsx') AS archive_name,
    reconciliation_id, reconciliation_name, status, if(balance_rows = 1, balance_amount, NULL) AS balance_amount
FROM ${reconciliation_lines}
JOIN runs ON period_name = month_id
