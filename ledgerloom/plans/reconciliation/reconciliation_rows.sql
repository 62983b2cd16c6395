-- The export, with each value that reads as an amount.
SELECT * EXCLUDE (digits),
    if(regexp_full_match(digits, '-?[0-9]{1,15}([.][0-9]+)?'), try_cast(digits AS DECIMAL(18, 2)), NULL) AS amount
FROM (SELECT *, replace(measure_value, ',', '') AS digits FROM recon_export)
