SELECT printf('%04d-%02d', c.bill_year, c.bill_month) AS month_key, count(DISTINCT cycle_id) AS cycles,
       count(record_id) AS total_records, count(*) FILTER (flagged) AS total_anomalies
FROM billing_cycles c LEFT JOIN scored_records USING (cycle_id) GROUP BY ALL
