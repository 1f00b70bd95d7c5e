SELECT cycle_id,
       (SELECT count(*) FROM processing_log l WHERE l.cycle_id = c.cycle_id AND message = 'run started') AS attempts,
       count(record_id) AS total_records, count(*) FILTER (flagged) AS anomaly_count
FROM billing_cycles c
ANTI JOIN (SELECT cycle_id FROM processing_log WHERE message = 'run completed') USING (cycle_id)
LEFT JOIN scored_records USING (cycle_id)
GROUP BY c.cycle_id
