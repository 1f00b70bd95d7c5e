-- The notes of each case, oldest first.
SELECT anomaly_id,
       list({'analyst_name': analyst_name, 'note': note, 'noted_at': noted_at} ORDER BY noted_at, note_id) AS notes
FROM analyst_notes GROUP BY anomaly_id
