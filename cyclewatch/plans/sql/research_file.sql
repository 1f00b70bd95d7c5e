WITH precedents AS (
    SELECT billing_code, bill_type, anomaly_id, status,
           count(*) FILTER (status = 'resolved') OVER code AS resolved,
           count(*) FILTER (status = 'false_positive') OVER code AS dismissed
    FROM anomaly_cases WHERE status IN ('resolved', 'false_positive')
    WINDOW code AS (PARTITION BY billing_code, bill_type)
    QUALIFY row_number() OVER (code ORDER BY updated_at DESC, anomaly_id DESC) = 1
), last_notes AS (
    SELECT anomaly_id, note FROM analyst_notes
    QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY noted_at DESC, note_id DESC) = 1
)
SELECT c.anomaly_id, c.billing_code, c.bill_type, c.severity, c.assigned_to, r.active_amount,
       r.average AS rolling_average, coalesce(p.resolved, 0) AS resolved_before,
       coalesce(p.dismissed, 0) AS dismissed_before, p.anomaly_id AS precedent_id, p.status AS precedent_status,
       n.note AS precedent_note
FROM anomaly_cases c
LEFT JOIN scored_records r ON r.record_id = c.record_id
LEFT JOIN precedents p ON p.billing_code = c.billing_code AND p.bill_type = c.bill_type
LEFT JOIN last_notes n ON n.anomaly_id = p.anomaly_id
WHERE c.status IN ('open', 'investigating')
