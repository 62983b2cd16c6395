SELECT *, url_encode(entry_name) AS coded, regexp_replace(coded, '[^A-Za-z]', '', 'g') AS slug
FROM burst_lists
WHERE list_name = 'subscription' AND entry_name IS NOT NULL
