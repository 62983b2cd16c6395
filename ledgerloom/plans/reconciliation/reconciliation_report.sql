WITH due AS (
    SELECT *, try_strptime(end_date, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) AS ends,
        try_strptime(actual_end_date, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S']) AS ended,
        '\d\d?/\d\d?/\d{4}( \d\d?:\d\d:\d\d)?' AS date_shape
    FROM ${reconciliation_lines}
    WHERE period_name = (SELECT min(month_id) FROM fiscal_calendar WHERE load_flag = 'Y' AND close_day_1 = '2024-11-25')
)
SELECT try_cast(period_name AS BIGINT) AS period_name, status, timeliness, format_name,
    try_cast(reconciliation_id AS BIGINT) AS reconciliation_id, reconciliation_name, ends AS end_date,
    ended AS actual_end_date, balance_buckets, balance_amount, preparer, reviewer, auto_reconciled, user_region,
    reviewer_region, legal_entity, string_split(reconciliation_name, '-')[1] AS bu_name, account, department,
    reviewer_department, reconciliation_account_id, gpo_leader, reviewer_gpo_leader, auto_closed,
    try_cast(rejects_text AS BIGINT) AS rejects
FROM due
WHERE balance_rows < 2 AND rejects_rows < 2
    AND (balance_text IS NULL OR balance_amount IS NOT NULL)
    AND regexp_full_match(due.period_name, '\d{1,18}')
    AND regexp_full_match(due.reconciliation_id, '\d{1,18}') IS NOT FALSE
    AND regexp_full_match(rejects_text, '\d{1,18}') IS NOT FALSE
    AND (due.end_date IS NULL OR regexp_full_match(due.end_date, date_shape) AND ends IS NOT NULL)
    AND (due.actual_end_date IS NULL OR regexp_full_match(due.actual_end_date, date_shape) AND ended IS NOT NULL)
