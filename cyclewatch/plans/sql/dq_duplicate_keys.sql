WITH sizes(check_name, n) AS (
    SELECT 'cycle_date', count(*) FROM billing_cycles GROUP BY bill_year, bill_month, cycle_number
    UNION ALL SELECT 'cycle_path', count(*) FROM billing_cycles WHERE file_path IS NOT NULL GROUP BY file_path
    UNION ALL SELECT 'code', count(*) FROM billing_codes GROUP BY billing_code, bill_type
    UNION ALL SELECT 'cycle_code', count(*) FROM billing_data GROUP BY cycle_id, bill_type, billing_code
    UNION ALL SELECT 'case_record', count(*) FROM anomaly_cases GROUP BY record_id
    UNION ALL SELECT 'description', count(*) FROM code_descriptions WHERE billing_code IS NOT NULL
              GROUP BY billing_code, bill_type
    UNION ALL SELECT 'config_name', count(*) FROM config_changes GROUP BY config_name
)
SELECT check_name, count(*) FILTER (n > 1) AS duplicate_keys, (coalesce(sum(n), 0) - count(n))::BIGINT AS surplus_rows,
       coalesce(max(n), 0) AS largest_group
FROM unnest(['cycle_date', 'cycle_path', 'code', 'cycle_code', 'case_record', 'description', 'config_name'])
    checks(check_name)
LEFT JOIN sizes USING (check_name) GROUP BY check_name
