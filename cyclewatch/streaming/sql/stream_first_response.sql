SELECT anomaly_id, count(*) AS answers, first(note_id ORDER BY noted_at, note_id) AS first_note_id,
       min(epoch_us(noted_at) - epoch_us(created_at)) // 1000000 AS response_seconds
FROM anomaly_cases JOIN analyst_notes USING (anomaly_id)
WHERE noted_at BETWEEN created_at AND created_at + INTERVAL 168 HOUR GROUP BY anomaly_id
