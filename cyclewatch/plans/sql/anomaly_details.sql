WITH figures AS (
    SELECT *, (abs(scaled) * 100)::HUGEINT AS change_cents, (history * 100)::HUGEINT AS history_cents,
           (20 * change_cents + months) // (2 * months) AS mills,
           (2000 * change_cents + history_cents) // (2 * history_cents) AS tenths,
           (abs(diff) / dollars + abs(diff / average) / 0.25) / 2 AS base_score
    FROM scored_records WHERE breach
)
SELECT record_id, if(diff > 0, 'spike', 'drop') AS anomaly_type, dollars::DECIMAL(10, 4) AS threshold,
       (((2 * history_cents + months) // (2 * months))::DECIMAL(20, 0) * 0.01)::DECIMAL(15, 2) AS expected_value,
       diff / average AS percent_change, base_score, least(base_score, 1) AS anomaly_score,
       format('Threshold exceeded: ${:,}{} change ({}{}.{}%)', (mills // 1000)::BIGINT,
              rtrim(printf('.%03d', (mills % 1000)::INT), '.0'), if(diff < 0, '-', ''),
              (tenths // 10)::VARCHAR, (tenths % 10)::VARCHAR) AS description,
       CASE WHEN base_score >= 8 THEN 'critical' WHEN base_score >= 4 THEN 'high'
            WHEN base_score >= 2 THEN 'medium' ELSE 'low' END AS severity,
       if(severity = 'critical', 'High financial impact', 'Moderate impact') AS business_impact,
       'open' AS status, false AS is_researched
FROM figures
