WITH expected AS (
    SELECT calendar_date AS run_date,
        calendar_date - day(calendar_date)::INT + if(day(calendar_date) > 15, 15, 0) AS window_end,
        date_trunc('quarter', window_end)::DATE AS window_start,
        concat('Expenses_', window_start, ' to ', window_end, '.xlsx') AS file_name
    FROM fiscal_calendar
), checked AS (
    SELECT *, file_name IN (SELECT file_name FROM drive_files WHERE folder = 'reports') AS found FROM expected
)
SELECT run_date, window_start, window_end, file_name, found,
    if(found, 'expenses@mail.example', 'support@mail.example') AS to_addr,
    if(found, 'New version of Expenses is available',
        'Action Required: Report Generation Failed - Expenses') AS subject,
    if(found, concat(file_name, ' holds the expenses submitted from ', window_start, ' to ', window_end, '.'),
        'File Not Found: ' || file_name) AS body
FROM checked
