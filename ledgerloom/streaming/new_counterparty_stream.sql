WITH keyed AS (
    SELECT * REPLACE (coalesce(country, '-') AS country),
        regexp_replace(lower(company_name), '\PL', '', 'g') AS name_key
    FROM counterparties
)
SELECT name_key, country, company_name, extract_name, refreshed_at AS first_seen_at,
    count(*) OVER (PARTITION BY name_key, country) AS sightings
FROM keyed
WHERE name_key != ''
QUALIFY row_number() OVER (PARTITION BY name_key, country ORDER BY refreshed_at, extract_name, company_name) = 1
