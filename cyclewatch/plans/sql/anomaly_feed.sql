SELECT anomaly_id, row_number() OVER (ORDER BY created_at DESC, anomaly_id) AS position, a.billing_code, severity,
       a.status, processed_at, m.description AS code_description, active_amount, coalesce(notes, []) AS notes
FROM anomaly_cases a
LEFT JOIN billing_cycles USING (cycle_id) LEFT JOIN billing_codes m USING (code_id)
LEFT JOIN billing_data USING (record_id) LEFT JOIN case_notes USING (anomaly_id)
