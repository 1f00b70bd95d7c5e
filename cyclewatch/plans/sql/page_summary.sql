WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY processed_at DESC NULLS LAST, bill_type, billing_code, record_id) AS n
    FROM reviewed_records JOIN billing_cycles USING (cycle_id)
)
SELECT ceil(n / 50)::BIGINT AS page, arg_min(record_id, n) AS first_record_id, arg_max(record_id, n) AS last_record_id,
       count(*) AS row_count, count(*) FILTER (has_case) AS anomaly_count
FROM numbered GROUP BY ALL
