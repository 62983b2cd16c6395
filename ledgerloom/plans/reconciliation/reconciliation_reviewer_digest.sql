WITH items AS (
    SELECT DISTINCT reviewer, reconciliation_id, reconciliation_name, preparer, end_date, DATE '2024-11-29'
        - if(regexp_full_match(end_date, '\d\d?/\d\d?/\d{4}'), try_strptime(end_date, '%m/%d/%Y'), NULL)::DATE AS age
    FROM recon_export
    WHERE status != 'Closed'
), shown AS (
    SELECT *, list_transform([reconciliation_id, reconciliation_name, preparer, age::VARCHAR], lambda cell: coalesce(
        nullif(replace(replace(replace(cell, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), ''), '&nbsp;')) AS cells
    FROM items
    WHERE age > 0
)
SELECT coalesce(reviewer, '-') AS reviewer, count(*) AS item_count, least(max(age), 4)::INT AS urgency_tier,
    '<table><tr><th>ID</th><th>Name</th><th>Preparer</th><th>Days</th></tr>'
        || string_agg('<tr><td>' || array_to_string(cells, '</td><td>') || '</td></tr>', ''
            ORDER BY age DESC, reconciliation_id, reconciliation_name, preparer)
        || '</table>' AS table_html
FROM shown
GROUP BY 1
