WITH arrived AS (
    SELECT period_name, reconciliation_id,
        coalesce(list(amount) FILTER (measure_name = 'Balance Amount'), []) AS balances,
        coalesce(list(measure_value) FILTER (measure_name = 'Rejects'), []) AS counts
    FROM ${reconciliation_rows}
    WHERE period_name IS NOT NULL AND reconciliation_id IS NOT NULL AND measure_name IN ('Balance Amount', 'Rejects')
    GROUP BY ALL
)
SELECT period_name, reconciliation_id, len(balances) + len(counts) AS measure_rows,
    CASE
        WHEN len(balances) > 1 OR len(counts) > 1 THEN 'conflict'
        WHEN measure_rows = 2 THEN 'complete'
        ELSE 'waiting'
    END AS outcome,
    if(len(balances) = 1, balances[1], NULL) AS balance_amount,
    if(len(counts) = 1 AND regexp_full_match(counts[1], '\d{1,18}'), try_cast(counts[1] AS BIGINT), NULL) AS rejects
FROM arrived
