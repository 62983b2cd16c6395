WITH RECURSIVE named AS (
    SELECT nullif(regexp_replace(lower(company_name), '\PL', '', 'g'), '') AS one,
        if(extract_name = 'party', nullif(regexp_replace(lower(primary_company_name), '\PL', '', 'g'), ''), NULL)
            AS other
    FROM counterparties
), pairs AS (
    SELECT one, other FROM named UNION SELECT other, one FROM named
), reach (name_key, reached) AS (
    SELECT one, one FROM pairs WHERE one IS NOT NULL
    UNION
    SELECT name_key, other FROM reach JOIN pairs ON one = reached WHERE other IS NOT NULL
)
SELECT name_key, min(reached) AS network_key, count(*) AS network_size,
    (SELECT count(*) FROM pairs WHERE one = name_key AND other != one) AS direct_links
FROM reach
GROUP BY name_key
