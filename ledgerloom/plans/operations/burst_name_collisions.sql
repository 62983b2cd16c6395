SELECT list_name,
    regexp_replace(if(list_name = 'timecard', entry_name, url_encode(entry_name)), '\PL', '', 'g') AS slug,
    list_sort(list(DISTINCT entry_name)) AS entry_names, count(*) AS entry_count
FROM burst_lists
WHERE list_name IN ('timecard', 'subscription') AND entry_name IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT entry_name) > 1
