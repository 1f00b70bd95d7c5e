SELECT 'both' AS breakdown, severity, anomaly_type, count(*) AS case_count
FROM anomaly_cases WHERE severity <> '' AND anomaly_type <> '' GROUP BY severity, anomaly_type
UNION ALL SELECT 'severity', severity, 'all', count(*) FROM anomaly_cases WHERE severity <> '' GROUP BY severity
UNION ALL SELECT 'type', 'all', anomaly_type, count(*) FROM anomaly_cases WHERE anomaly_type <> '' GROUP BY anomaly_type
