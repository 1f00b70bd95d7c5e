SELECT bill_type, count(anomaly_id) AS case_count
FROM unnest(['SEC', 'ACR', 'SUB', 'ADD']) types(bill_type) LEFT JOIN anomaly_cases USING (bill_type) GROUP BY ALL
