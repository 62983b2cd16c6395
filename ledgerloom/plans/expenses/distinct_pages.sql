-- Each page once. DuckDB has no XML parser, so a document counts as readable if it isn't cut off.
SELECT DISTINCT *, coalesce(ends_with(schema_xml, '</rowset>') AND ends_with(page_xml, '</rowset>'), false) AS readable
FROM expense_pages
