WITH months AS (
    SELECT month_id AS period_name, max(calendar_date) AS last_day FROM fiscal_calendar GROUP BY ALL
), reports AS (
    SELECT period_name, min(calendar_date) AS reported_on
    FROM months JOIN fiscal_calendar ON calendar_date > last_day AND day_name = 'Friday'
    GROUP BY ALL
), lines AS (
    SELECT *,
        if(regexp_full_match(posted_date, '\d\d?/\d\d?/\d{4}'), try_strptime(posted_date, '%m/%d/%Y'), NULL)::DATE
            - reported_on AS days_late
    FROM ${usd_lines}
    JOIN reports USING (period_name)
)
SELECT period_name, reported_on, coalesce(je_source, '-') AS je_source, count(*) AS line_count,
    count(*) FILTER (days_late > 0) AS late_lines,
    coalesce(sum(usd) FILTER (days_late > 0), 0)::DECIMAL(28, 2) AS late_usd,
    greatest(max(days_late), 0)::INT AS most_days_late
FROM lines
GROUP BY ALL
