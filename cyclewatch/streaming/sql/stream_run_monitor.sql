WITH events AS (
    SELECT *, CASE WHEN message = 'run started' THEN 'running' WHEN message = 'run completed' THEN 'completed'
                   WHEN message LIKE 'run failed%' THEN 'failed' END AS step
    FROM processing_log WHERE cycle_id IS NOT NULL AND logged_at IS NOT NULL
)
SELECT cycle_id, coalesce(last(step ORDER BY logged_at, log_id) FILTER (step IS NOT NULL), 'unknown') AS state,
       count(*) FILTER (step = 'running') AS starts, count(*) FILTER (log_level = 'WARNING') AS warnings,
       count(*) FILTER (log_level = 'ERROR') AS errors, min(logged_at) AS first_logged_at,
       max(logged_at) AS last_logged_at
FROM events GROUP BY cycle_id
