SELECT pull_id, count(*) AS page_count,
    any_value(landed) - count(*) AS extra_copies,
    greatest(max(page_no), 0) - count(*) FILTER (page_no >= 1) AS missing_pages,
    count(*) FILTER (NOT readable) AS bad_pages,
    sum(if(readable, len(regexp_extract_all(page_xml, '<Row/?>')), 0))::BIGINT AS line_count,
    bool_or(finished) AS is_finished,
    is_finished AND missing_pages = 0 AND bad_pages = 0 AS is_complete
FROM ${distinct_pages}
JOIN (SELECT pull_id, count(*) AS landed FROM expense_pages GROUP BY ALL) USING (pull_id)
GROUP BY pull_id
