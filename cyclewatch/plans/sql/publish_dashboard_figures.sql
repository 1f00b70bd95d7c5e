-- All rounding is done on whole numbers: n / d to the nearest is (2n + sign(n) * d) // 2d.
WITH cents AS (
    SELECT record_id, breach, months, (scaled * 100)::HUGEINT AS change, (history * 100)::HUGEINT AS total,
           (amount_1_ago * 100)::HUGEINT AS base, active_amount - amount_1_ago AS mom_change,
           (mom_change * 100)::HUGEINT AS step,
           (20 * abs(change) + months) // nullif(2 * months, 0) AS mills,
           (2000 * abs(change) + total) // nullif(2 * total, 0) AS tenths
    FROM scored_records
)
SELECT record_id,
       (((2 * total + sign(total) * months) // nullif(2 * months, 0))::DECIMAL(20, 0) * 0.01)::DECIMAL(15, 2)
           AS rolling_average,
       (((2 * change + sign(change) * months) // nullif(2 * months, 0))::DECIMAL(20, 0) * 0.01)::DECIMAL(16, 2)
           AS active_vs_avg,
       (if(total > 0, (20000 * change + sign(change) * total) // (2 * total), 0 * change)::DECIMAL(25, 0) * 0.0001)
           ::DECIMAL(25, 4) AS avg_percent,
       mom_change,
       (if(base > 0, (20000 * step + sign(step) * base) // (2 * base), 0 * step)::DECIMAL(25, 0) * 0.0001)
           ::DECIMAL(25, 4) AS mom_percent,
       if(breach, 1, NULL)::DECIMAL(10, 4) AS anomaly_score,
       CASE WHEN breach THEN format('Threshold exceeded: ${:,}{} change ({}{}.{}%)', (mills // 1000)::BIGINT,
            rtrim(printf('.%03d', (mills % 1000)::INT), '.0'), if(change < 0, '-', ''),
            (tenths // 10)::VARCHAR, (tenths % 10)::VARCHAR) END AS anomaly_reason,
       anomaly_id
FROM cents LEFT JOIN (SELECT record_id, min(anomaly_id) AS anomaly_id FROM anomaly_cases GROUP BY ALL) USING (record_id)
