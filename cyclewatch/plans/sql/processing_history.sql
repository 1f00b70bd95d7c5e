SELECT cycle_id, row_number() OVER (ORDER BY processed_at DESC NULLS LAST, cycle_id DESC) AS position,
       try(make_date(bill_year, bill_month, 1)) AS cycle_date, cycle_number, status, processed_at,
       coalesce(records, 0) AS total_records, coalesce(errors, 0) AS error_count, last_error
FROM billing_cycles
LEFT JOIN (SELECT cycle_id, count(*) AS records FROM billing_data GROUP BY ALL) USING (cycle_id)
LEFT JOIN (
    SELECT cycle_id, count(*) AS errors, last(message ORDER BY logged_at NULLS FIRST, log_id) AS last_error
    FROM processing_log WHERE log_level = 'ERROR' GROUP BY ALL
) USING (cycle_id)
