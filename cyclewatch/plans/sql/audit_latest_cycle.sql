SELECT row_id, file_id, bill_type, billing_code, active::DOUBLE AS active_amount, average AS rolling_average,
       diff AS active_vs_avg, z AS z_score, dropped AS drop_to_zero, is_new AS new_code, flagged AS is_anomaly
FROM scored_rows
WHERE file_id = (SELECT file_id FROM judged_files WHERE well_named ORDER BY created_at DESC, file_id DESC LIMIT 1)
