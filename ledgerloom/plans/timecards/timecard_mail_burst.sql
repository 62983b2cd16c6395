WITH entries AS (
    SELECT *, regexp_replace(entry_name, '\PL', '', 'g') AS slug, [slug || '.pdf', slug || '.xlsx'] AS needed
    FROM burst_lists
    WHERE list_name = 'timecard' AND entry_name IS NOT NULL
), rendered AS (
    SELECT file_name FROM drive_files WHERE folder = 'timecard_out'
), assessed AS (
    SELECT *,
        CASE
            WHEN count(DISTINCT entry_name) OVER (PARTITION BY slug) > 1 THEN 'collision'
            WHEN needed[1] NOT IN (FROM rendered) OR needed[2] NOT IN (FROM rendered) THEN 'missing'
            WHEN entry_id > min(entry_id) OVER (PARTITION BY entry_name) THEN 'repeat'
            ELSE 'ready'
        END AS outcome
    FROM entries
)
SELECT entry_id, entry_name, outcome, to_addr, cc_addr, 'support@mail.example' AS bcc_addr,
    'Weekly Hours (' || entry_name || ')' AS subject, message_text AS body, needed AS attachments
FROM assessed
WHERE outcome = 'ready'
UNION ALL
SELECT entry_id, entry_name, outcome, 'support@mail.example', NULL, NULL,
    'Action Required:' || entry_name || '- Delivery Failed', outcome, []
FROM assessed
WHERE outcome != 'ready'
