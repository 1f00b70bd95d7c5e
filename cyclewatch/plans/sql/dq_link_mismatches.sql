WITH copies(table_name, row_id, parent_table, column_name, own_value, parent_value) AS (
    SELECT 'billing_data', record_id, 'billing_cycles', unnest(['bill_year', 'bill_month', 'cycle_number']),
           unnest([r.bill_year, r.bill_month, r.cycle_number])::VARCHAR,
           unnest([p.bill_year, p.bill_month, p.cycle_number])::VARCHAR
    FROM billing_data r JOIN billing_cycles p USING (cycle_id)
    UNION ALL
    SELECT 'billing_data', record_id, 'billing_codes', unnest(['billing_code', 'bill_type']),
           unnest([r.billing_code, r.bill_type]), unnest([p.billing_code, p.bill_type])
    FROM billing_data r JOIN billing_codes p USING (code_id)
    UNION ALL
    SELECT 'anomaly_cases', anomaly_id, 'billing_data', unnest(['cycle_id', 'code_id', 'billing_code', 'bill_type']),
           unnest([r.cycle_id::VARCHAR, r.code_id::VARCHAR, r.billing_code, r.bill_type]),
           unnest([p.cycle_id::VARCHAR, p.code_id::VARCHAR, p.billing_code, p.bill_type])
    FROM anomaly_cases r JOIN billing_data p USING (record_id)
)
SELECT * FROM copies WHERE own_value <> parent_value
