SELECT cycle_id, processed_at, count(record_id) AS record_count,
       (SELECT count(*) FROM anomaly_cases a WHERE a.cycle_id = c.cycle_id) AS case_count,
       coalesce(sum(active_amount), 0)::DECIMAL(25, 2) AS total_amount
FROM recently_processed c LEFT JOIN billing_data USING (cycle_id) GROUP BY c.cycle_id, processed_at
