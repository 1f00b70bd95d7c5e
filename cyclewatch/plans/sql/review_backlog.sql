SELECT coalesce(nullif(lower(trim(assigned_to, ' ')), ''), 'unassigned') AS assignee, severity, count(*) AS case_count,
       count(*) FILTER (NOT is_researched) AS unresearched, count(*) FILTER (notes IS NULL) AS without_notes,
       ((SELECT max(created_at)::DATE FROM anomaly_cases) - min(created_at)::DATE)::INT AS oldest_days
FROM anomaly_cases LEFT JOIN case_notes USING (anomaly_id)
WHERE status IN ('open', 'investigating') GROUP BY assignee, severity
