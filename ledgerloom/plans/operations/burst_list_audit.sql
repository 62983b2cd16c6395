WITH entries AS (
    SELECT *, row_number() OVER (PARTITION BY list_name, entry_name ORDER BY entry_id) AS mention,
        entry_name IN (SELECT group_name FROM group_members WHERE group_name IS NOT NULL) AS is_group,
        list_filter(string_split(concat_ws(';', to_addr, cc_addr, wednesday_addr), ';'),
            lambda address: NOT regexp_full_match(trim(address), '|[^@\s,]+@[^@\s,.]+(\.[^@\s,.]+)+')) AS malformed
    FROM burst_lists
), assessed AS (
    SELECT entry_id, list_name, entry_name, unnest([
        if(entry_name IS NULL, 'no name', NULL),
        if(entry_name IS NOT NULL AND mention > 1, 'repeated name', NULL),
        if(list_name = 'access' AND entry_name IS NOT NULL AND NOT is_group, 'unknown group', NULL),
        if(list_name != 'access' AND regexp_full_match(coalesce(to_addr, ''), '[\s;]*'), 'no recipient', NULL),
        if(list_name = 'subscription' AND regexp_full_match(coalesce(wednesday_addr, ''), '[\s;]*'),
            'no Wednesday recipient', NULL),
        if(len(malformed) > 0, 'malformed address', NULL)
    ]) AS problem
    FROM entries
)
SELECT * FROM assessed WHERE problem IS NOT NULL
