WITH reconciliations AS (
    SELECT DISTINCT period_name, reconciliation_id, preparer, reviewer, status, timeliness, end_date, actual_end_date,
        auto_reconciled, auto_reconciled IS DISTINCT FROM 'Yes' AS by_hand,
        try_strptime(actual_end_date, ['%m/%d/%Y', '%m/%d/%Y %H:%M:%S'])::DATE AS closed_on,
        try_strptime(end_date, '%m/%d/%Y')::DATE AS due_on
    FROM recon_export
), assessed AS (
    SELECT period_name, reconciliation_id, preparer, reviewer, unnest([
        if(by_hand AND status = 'Closed' AND preparer = reviewer, 'signed off by its preparer', NULL),
        if(by_hand AND reviewer IS NULL, 'nobody to sign off', NULL),
        if(status = 'Closed' AND closed_on IS NULL, 'closed without a date', NULL),
        if(timeliness = 'On Time' AND closed_on > due_on, 'late but shown on time', NULL)
    ]) AS problem
    FROM reconciliations
)
SELECT * FROM assessed WHERE problem IS NOT NULL
