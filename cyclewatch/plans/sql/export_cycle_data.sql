SELECT record_id, cycle_id, r.bill_type, r.billing_code, active_amount, z AS z_score, flagged AS is_anomaly,
       m.description AS code_description
FROM scored_records r SEMI JOIN billing_cycles USING (cycle_id) LEFT JOIN billing_codes m USING (code_id)
