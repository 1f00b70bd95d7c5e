WITH links(table_name, column_name, row_id, missing_id) AS (
    SELECT 'billing_data', 'cycle_id', record_id, cycle_id FROM billing_data
    UNION ALL SELECT 'billing_data', 'code_id', record_id, code_id FROM billing_data
    UNION ALL SELECT 'anomaly_cases', 'cycle_id', anomaly_id, cycle_id FROM anomaly_cases
    UNION ALL SELECT 'anomaly_cases', 'code_id', anomaly_id, code_id FROM anomaly_cases
    UNION ALL SELECT 'anomaly_cases', 'record_id', anomaly_id, record_id FROM anomaly_cases
    UNION ALL SELECT 'analyst_notes', 'cycle_id', note_id, cycle_id FROM analyst_notes
    UNION ALL SELECT 'analyst_notes', 'anomaly_id', note_id, anomaly_id FROM analyst_notes
    UNION ALL SELECT 'processing_log', 'cycle_id', log_id, cycle_id FROM processing_log
), parents(column_name, missing_id) AS (
    SELECT 'cycle_id', cycle_id FROM billing_cycles
    UNION ALL SELECT 'code_id', code_id FROM billing_codes
    UNION ALL SELECT 'record_id', record_id FROM billing_data
    UNION ALL SELECT 'anomaly_id', anomaly_id FROM anomaly_cases
)
SELECT * FROM links ANTI JOIN parents USING (column_name, missing_id) WHERE missing_id IS NOT NULL
