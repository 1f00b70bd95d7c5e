WITH types AS (SELECT unnest(['SEC', 'ACR', 'SUB', 'ADD'])),
offences(table_name, column_name, bad_value) AS (
    SELECT 'billing_data', 'bill_type', bill_type FROM billing_data WHERE bill_type NOT IN (FROM types)
    UNION ALL SELECT 'billing_codes', 'bill_type', bill_type FROM billing_codes WHERE bill_type NOT IN (FROM types)
    UNION ALL SELECT 'anomaly_cases', 'bill_type', bill_type FROM anomaly_cases WHERE bill_type NOT IN (FROM types)
    UNION ALL SELECT 'anomaly_cases', 'severity', severity FROM anomaly_cases
              WHERE severity NOT IN ('low', 'medium', 'high', 'critical')
    UNION ALL SELECT 'anomaly_cases', 'status', status FROM anomaly_cases
              WHERE status NOT IN ('open', 'investigating', 'resolved', 'false_positive')
    UNION ALL SELECT 'anomaly_cases', 'anomaly_type', anomaly_type FROM anomaly_cases
              WHERE anomaly_type NOT IN ('threshold_exceeded', 'spike', 'drop', 'zero_drop')
    UNION ALL SELECT 'billing_data', 'bill_month', bill_month::VARCHAR FROM billing_data
              WHERE bill_month NOT BETWEEN 1 AND 12
    UNION ALL SELECT 'billing_data', 'cycle_number', cycle_number::VARCHAR FROM billing_data
              WHERE cycle_number NOT BETWEEN 1 AND 30
)
SELECT *, count(*) AS row_count FROM offences GROUP BY ALL
