SELECT bill_year, bill_month, cycle_number,
       printf('%02d-%02d-%04d', bill_month, cycle_number, bill_year) AS cycle_label,
       count(*) AS total_records, count(*) FILTER (breach) AS anomaly_count,
       sum(active_amount)::DECIMAL(25, 2) AS total_amount
FROM scored_records SEMI JOIN billing_codes USING (billing_code, bill_type)
WHERE active_amount IS NOT NULL GROUP BY ALL
