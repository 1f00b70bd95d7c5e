WITH figures AS (
    SELECT *, record_id IN (SELECT record_id FROM anomaly_cases) AS has_case,
           (history * 100)::HUGEINT AS history_cents, (amount_1_ago * 100)::HUGEINT AS base,
           ((active_amount - amount_1_ago) * 100)::HUGEINT AS step,
           coalesce(if(base > 0, (2000 * abs(step) + base) // (2 * base), NULL), 0) AS tenths,
           round((abs(coalesce(step, 0)) / 1e7 + coalesce(if(base > 0, 10 * abs(step) / base, NULL), 0)) / 2, 14)
               AS weight,
           [coalesce(format('${}{:,}.{:02d}', if(cents < 0, '-', ''),
                            (abs(cents) // 100)::BIGINT, (abs(cents) % 100)::INT), 'N/A')
            FOR cents IN [(active_amount * 100)::HUGEINT,
                          sign(history_cents) * ((2 * abs(history_cents) + months) // (2 * months)), step]] AS texts
    FROM scored_records
)
SELECT record_id, texts[1] AS amount_text, texts[2] AS average_text, texts[3] AS change_text,
       concat(if(step < 0 AND tenths > 0, '-', ''), tenths // 10, '.', tenths % 10, '%') AS percent_text,
       if(has_case, 'Anomaly', 'Normal') AS status_label,
       CASE WHEN NOT has_case THEN 'normal' WHEN weight > 0.8 THEN 'critical' WHEN weight > 0.6 THEN 'high'
            WHEN weight > 0.4 THEN 'medium' ELSE 'low' END AS band
FROM figures
