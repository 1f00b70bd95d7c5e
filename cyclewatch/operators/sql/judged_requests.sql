-- Posted notes, once each, with their decoded fields and their outcome.
WITH decoded AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc,
           list_reverse(json_keys(doc)) AS names, list_reverse(json_extract_string(doc, '$.*')) AS texts,
           texts[list_position(names, 'anomalyId')] AS link,
           texts[list_position(names, 'analystName')] AS analyst_name, texts[list_position(names, 'note')] AS note
    FROM (SELECT DISTINCT * FROM note_requests)
)
SELECT request_id, received_at, anomaly_id, analyst_name, note,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN list_bool_or([regexp_full_match(coalesce(x, ''), '[ \t\r\n]*') FOR x IN [link, analyst_name, note]])
                THEN 'missing_field'
            WHEN anomaly_id IS NULL THEN 'unknown_anomaly' ELSE 'accepted' END AS outcome
FROM decoded LEFT JOIN anomaly_cases ON link = anomaly_id::VARCHAR
