-- Stored records, marked if a case names them.
SELECT *, record_id IN (SELECT record_id FROM anomaly_cases) AS has_case FROM billing_data
