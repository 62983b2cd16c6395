WITH balances AS (
    SELECT reconciliation_account_id, period_name, min(amount) AS balance_amount
    FROM ${reconciliation_rows}
    WHERE measure_name = 'Balance Amount' AND reconciliation_account_id IS NOT NULL
        AND regexp_full_match(period_name, '\d{6}')
    GROUP BY ALL
    HAVING count(DISTINCT amount) = 1
)
SELECT *, lag(period_name) OVER months AS previous_period, lag(balance_amount) OVER months AS previous_balance,
    (balance_amount - previous_balance)::DECIMAL(28, 2) AS movement,
    movement::DOUBLE / nullif(abs(previous_balance), 0)::DOUBLE AS movement_ratio
FROM balances
WINDOW months AS (PARTITION BY reconciliation_account_id ORDER BY period_name)
