WITH nodes AS (
    SELECT fiscal_year, coalesce(period_name, '-') AS period_name, rollup_level,
        if(rollup_level >= 1, coalesce(segment_id, '-'), NULL) AS segment_id,
        if(rollup_level >= 2, coalesce(total_unit_id, '-'), NULL) AS total_unit_id,
        if(rollup_level >= 3, coalesce(major_unit_id, '-'), NULL) AS major_unit_id,
        if(rollup_level >= 4, coalesce(business_unit_id, '-'), NULL) AS business_unit_id,
        count(*) AS line_count, sum(usd)::DECIMAL(28, 2) AS usd_total
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS rollup_level FROM ${usd_lines})
    GROUP BY ALL
)
SELECT *, (sum(usd_total) OVER node)::DECIMAL(28, 2) AS usd_year_to_date
FROM nodes
WINDOW node AS (
    PARTITION BY fiscal_year, segment_id, total_unit_id, major_unit_id, business_unit_id ORDER BY period_name
)
