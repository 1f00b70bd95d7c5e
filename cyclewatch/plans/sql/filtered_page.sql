SELECT record_id,
       row_number() OVER (ORDER BY processed_at DESC NULLS LAST, bill_type, billing_code, record_id) AS position,
       printf('%02d-%02d-%04d', c.bill_month, c.cycle_number, c.bill_year) AS cycle_label, billing_code, active_amount,
       has_case AS is_anomaly, count(*) OVER () AS total_records, ceil(total_records / 50)::BIGINT AS total_pages
FROM reviewed_records JOIN billing_cycles c USING (cycle_id)
WHERE contains(cycle_label, '12') AND bill_type = 'SEC' QUALIFY position BETWEEN 51 AND 100
