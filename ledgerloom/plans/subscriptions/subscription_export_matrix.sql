SELECT views.entry_id, dashboards.entry_id AS dashboard_id, entry_name AS view_name, dashboard,
    '/views/Staff/' || dashboard || '.png?View=' || coded AS url, slug || '_' || dashboard || '.png' AS file_name
FROM ${subscribed_views} AS views
JOIN dashboards USING (list_name)
WHERE dashboard IS NOT NULL
