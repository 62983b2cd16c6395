WITH described AS (
    SELECT * EXCLUDE (source_file, row_ord, fiscal_year, measure_name, measure_value, amount) FROM ${journal_rows}
), longest AS (
    SELECT coalesce(business_unit_id, '-') AS unit, coalesce(max(length(COLUMNS(*))), 0) FROM described GROUP BY 1
), listed AS (
    SELECT unit, to_json(longest) AS lengths, json_keys(lengths)[2:] AS names FROM longest
)
SELECT unit AS business_unit_id, list_position(names, column_name) AS column_no, column_name,
    (lengths ->> column_name)::INT AS longest_value,
    greatest(longest_value, length(column_name))::INT + 2 AS column_width
FROM (SELECT *, unnest(names) AS column_name FROM listed)
