-- The timecard export with its hours and days read.
SELECT * EXCLUDE (digits),
    if(regexp_full_match(digits, '-?[0-9]{1,15}([.][0-9]+)?'), try_cast(digits AS DECIMAL(18, 2)), NULL) AS hours,
    if(regexp_full_match(time_card_dt, '\d\d?/\d\d?/\d{4}'),
        try_strptime(time_card_dt, '%m/%d/%Y'), NULL)::DATE AS worked,
    worked + (7 - isodow(worked))::INT AS week_ending
FROM (SELECT *, replace(measure_value, ',', '') AS digits FROM timecard_export)
