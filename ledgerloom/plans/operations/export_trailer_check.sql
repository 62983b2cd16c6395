WITH exports AS (
    SELECT 'ledger' AS export_name, source_file, row_ord, union_source AS mark, measure_name AS measure, measure_value,
        ['Transactional Amount', 'Functional Amount', 'Reporting USD Amount'] AS measures
    FROM ledger_export
    UNION ALL
    SELECT 'timecard', source_file, row_ord, leader_l1, 'Hours', measure_value, ['Hours'] FROM timecard_export
), placed AS (
    SELECT *, replace(measure_value, ',', '') AS digits,
        if(regexp_full_match(digits, '-?[0-9]{1,15}([.][0-9]+)?'), try_cast(digits AS DECIMAL(18, 2)), NULL) AS amount,
        row_number() OVER (PARTITION BY export_name, source_file ORDER BY row_ord DESC) <= len(measures) AS in_trailer
    FROM exports
)
SELECT export_name, source_file, measure_name,
    coalesce(sum(amount) FILTER (measure = measure_name AND NOT in_trailer), 0)::DECIMAL(28, 2) AS body_total,
    last(amount ORDER BY row_ord) FILTER (measure = measure_name AND in_trailer AND mark = 'All') AS stated_total,
    (count(*) FILTER (in_trailer AND mark IS DISTINCT FROM 'All'))::INT AS lost_rows,
    CASE WHEN stated_total IS NULL THEN 'no_total' WHEN stated_total = body_total THEN 'match' ELSE 'mismatch' END
        AS outcome
FROM (SELECT *, unnest(measures) AS measure_name FROM placed)
GROUP BY export_name, source_file, measure_name
