SELECT record_id, printf('%02d-%02d-%04d', c.bill_month, c.cycle_number, c.bill_year) AS cycle_label, r.billing_code,
       r.bill_type, m.description AS code_description, r.active_amount::DOUBLE AS active_amount,
       average AS rolling_average, (r.active_amount - amount_1_ago)::DOUBLE AS mom_change,
       if(anomaly_id IS NULL, 'Normal', 'Anomaly') AS status_label, severity, coalesce(notes, []) AS notes
FROM scored_records r JOIN billing_cycles c USING (cycle_id) JOIN billing_codes m USING (code_id)
LEFT JOIN (SELECT DISTINCT ON (record_id) * FROM anomaly_cases ORDER BY anomaly_id) USING (record_id)
LEFT JOIN (
    SELECT record_id,
           list({'analyst_name': analyst_name, 'note': note, 'noted_at': noted_at} ORDER BY noted_at, note_id) AS notes
    FROM anomaly_cases JOIN analyst_notes USING (anomaly_id) GROUP BY record_id
) USING (record_id)
