SELECT cycle_id, count(record_id) AS total_records, count(*) FILTER (flagged) AS anomaly_count,
       count(DISTINCT billing_code) AS unique_codes, count(DISTINCT bill_type) AS bill_types,
       coalesce(sum(active_amount), 0)::DECIMAL(25, 2) AS total_amount
FROM billing_cycles LEFT JOIN scored_records USING (cycle_id) GROUP BY cycle_id
