-- Every field of every line on a readable page, as text and, where it reads as one, as a time.
WITH records AS (
    SELECT pull_id, page_no, fetched_at, regexp_extract_all(schema_xml, 'columnHeading="([^"]*)"', 1) AS headings,
        unnest(found) AS record, generate_subscripts(found, 1)::INT AS row_no
    FROM (SELECT *, regexp_extract_all(page_xml, '(?s)<Row>.*?</Row>|<Row/>') AS found FROM ${distinct_pages})
    WHERE readable
), fields AS (
    SELECT * EXCLUDE (headings), unnest(headings) AS heading, generate_subscripts(headings, 1)::INT - 1 AS field_no
    FROM records
), texts AS (
    SELECT * EXCLUDE (record), split_part(split_part(record, '<Column' || field_no || '>', 2), '<', 1) AS raw
    FROM fields
)
SELECT * EXCLUDE (raw),
    nullif(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), '') AS text_value,
    if(regexp_full_match(raw, '\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}'),
        try_strptime(raw, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y']), NULL) AS time_value
FROM texts
