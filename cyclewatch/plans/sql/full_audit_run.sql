SELECT printf('%04d-%02d', bill_year, bill_month) AS month_key, count(*) AS cycles,
       sum(total_records)::BIGINT AS total_records, sum(anomaly_count)::BIGINT AS total_anomalies
FROM judged_files WHERE outcome = 'stored' GROUP BY ALL
