SELECT request_id, outcome, anomaly_id, analyst_name, note FROM judged_requests WHERE outcome = 'accepted'
UNION ALL SELECT request_id, outcome, NULL, NULL, NULL FROM judged_requests WHERE outcome <> 'accepted'
