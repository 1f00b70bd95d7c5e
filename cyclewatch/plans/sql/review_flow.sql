WITH timed AS (
    SELECT severity, created_at, date_trunc('month', created_at)::DATE AS opened_in,
           CASE WHEN status IN ('resolved', 'false_positive') THEN greatest(created_at, updated_at) END AS decided_at,
           date_trunc('month', decided_at)::DATE AS decided_in
    FROM anomaly_cases
), months AS (
    SELECT severity, opened_in AS month_start FROM timed
    UNION SELECT severity, decided_in FROM timed WHERE decided_in IS NOT NULL
)
SELECT severity, month_start, count(*) FILTER (opened_in = month_start) AS opened,
       count(*) FILTER (decided_in = month_start) AS decided,
       avg(date_sub('second', created_at, decided_at)) FILTER (decided_in = month_start) / 3600
           AS mean_hours_to_verdict,
       count(*) FILTER (opened_in <= month_start AND coalesce(decided_in > month_start, true)) AS undecided_at_end
FROM months JOIN timed USING (severity) GROUP BY severity, month_start
