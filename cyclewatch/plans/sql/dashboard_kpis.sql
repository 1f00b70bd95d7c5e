SELECT (SELECT coalesce(sum(active_amount), 0)::DECIMAL(25, 2) FROM billing_data) AS total_revenue,
       count(*) AS anomalies_detected, count(*) FILTER (severity = 'critical') AS critical_issues,
       (SELECT count(*) FROM recently_processed) AS processing_cycles
FROM anomaly_cases
