SELECT *, coalesce(amount, 0) AS usd FROM ${journal_rows} WHERE measure_name = 'Reporting USD Amount'
