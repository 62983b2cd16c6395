WITH expected AS (
    SELECT calendar_date AS run_date, strftime(calendar_date, 'New_Companies_%Y%m%d.xlsx') AS file_name
    FROM fiscal_calendar
), checked AS (
    SELECT *, file_name IN (SELECT file_name FROM drive_files WHERE folder = 'reports') AS found FROM expected
)
SELECT *, if(found, 'compliance@mail.example', 'support@mail.example') AS to_addr,
    if(found, 'support@mail.example', NULL) AS bcc_addr,
    if(found, '', 'Action Required: Delivery Failed - ') || 'New Company Report' AS subject,
    if(found, file_name || ' is attached.', 'File Not Found: ' || file_name) AS body
FROM checked
