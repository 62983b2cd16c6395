SELECT manifest_name, line_no, csv_name, replace(csv_name, '.csv', '.xlsx') AS workbook_name,
    workbook_name IN (SELECT file_name FROM drive_files WHERE folder = 'customs') AS workbook_found
FROM ${loaded_files}
