SELECT record_id, row_number() OVER (ORDER BY processed_at DESC NULLS LAST, record_id) AS position, cycle_id,
       bill_type, active_amount, average AS rolling_average, diff AS active_vs_avg, flagged AS is_anomaly, processed_at
FROM scored_records JOIN billing_cycles USING (cycle_id) WHERE billing_code = 'EV-MISC'
