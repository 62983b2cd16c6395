SELECT *, 'File not generated for ' || entry_name AS body
FROM (
    SELECT entry_id, entry_name, EXISTS (FROM subleader_export WHERE leader = entry_name) AS has_teams,
        EXISTS (FROM ${time_cards} WHERE leader_l2 = entry_name) AS has_cards
    FROM burst_lists
    WHERE list_name = 'timecard' AND entry_name IS NOT NULL
)
WHERE NOT has_teams OR NOT has_cards
