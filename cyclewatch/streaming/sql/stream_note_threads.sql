SELECT anomaly_id, count(*) AS note_count, max(received_at) AS last_received_at,
       last(analyst_name ORDER BY received_at, request_id) AS last_analyst,
       last(note ORDER BY received_at, request_id) AS last_note
FROM judged_requests WHERE outcome = 'accepted' GROUP BY anomaly_id
