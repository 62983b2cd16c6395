SELECT employee_num, week_ending, count(*) AS card_count, coalesce(sum(hours), 0)::DECIMAL(28, 2) AS total_hours,
    coalesce(sum(hours) FILTER (
        regexp_full_match(adj_time_card_date, '\d\d?/\d\d?/\d{4}')
        AND try_strptime(adj_time_card_date, '%m/%d/%Y') > week_ending
    ), 0)::DECIMAL(28, 2) AS late_hours
FROM ${typed_cards}
WHERE employee_num IS NOT NULL AND worked IS NOT NULL
GROUP BY ALL
