WITH keyed AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (source_file, row_ord, measure_name, measure_value, amount))) AS line,
        coalesce(measure_name IN ('Transactional Amount', 'Functional Amount', 'Reporting USD Amount'), false) AS known
    FROM ${journal_rows}
)
SELECT source_file, row_ord, je_number, je_line_number, measure_name, measure_value,
    CASE
        WHEN NOT known THEN 'unknown_measure'
        WHEN measure_value IS NOT NULL AND amount IS NULL THEN 'bad_amount'
        WHEN count(*) OVER (PARTITION BY line, measure_name) > 1 THEN 'repeated_measure'
        WHEN count(DISTINCT if(known, measure_name, NULL)) OVER (PARTITION BY line) < 3 THEN 'incomplete_line'
    END AS problem
FROM keyed
QUALIFY problem IS NOT NULL
