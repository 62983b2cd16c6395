WITH reconciliations AS (
    SELECT * EXCLUDE (measure_name, measure_value),
        bool_or(measure_name = 'Rejects' AND regexp_full_match(measure_value, '\d*[1-9]\d*')) AS rejected
    FROM recon_export
    GROUP BY ALL
)
SELECT coalesce(period_name, '-') AS period_name, coalesce(gpo_leader, '-') AS gpo_leader,
    count(*) AS reconciliation_count,
    count(*) FILTER (timeliness = 'Late') AS late_count,
    count(*) FILTER (status IS NULL OR status != 'Closed') AS open_count,
    count(*) FILTER (auto_reconciled = 'Yes') AS auto_count,
    count(*) FILTER (rejected) AS rejected_count,
    late_count / reconciliation_count AS late_share
FROM reconciliations
GROUP BY 1, 2
