-- The exports without their last three rows, with each value that reads as an amount.
SELECT * EXCLUDE (digits, row_index),
    if(regexp_full_match(digits, '-?[0-9]{1,15}([.][0-9]+)?'), try_cast(digits AS DECIMAL(18, 2)), NULL) AS amount
FROM (SELECT *, replace(measure_value, ',', '') AS digits FROM ledger_export)
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_ord DESC) > 3
