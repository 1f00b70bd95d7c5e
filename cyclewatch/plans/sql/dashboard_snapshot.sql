SELECT 'anomalies' AS section, count(*) AS row_count FROM anomaly_cases
UNION ALL SELECT 'anomaly_stats', count(DISTINCT (severity, anomaly_type)) FROM anomaly_cases
UNION ALL SELECT 'cycles', count(*) FROM recently_processed
UNION ALL SELECT 'monthly_totals', count(DISTINCT (bill_year, bill_month, bill_type))
          FROM billing_data SEMI JOIN recently_processed USING (cycle_id)
UNION ALL SELECT 'top_codes', least(count(DISTINCT (billing_code, bill_type)), 10) FROM anomaly_cases
UNION ALL SELECT 'by_bill_type', count(DISTINCT bill_type) FROM anomaly_cases
UNION ALL SELECT 'billing_data', count(*) FROM billing_data
