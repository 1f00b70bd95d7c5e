WITH clauses AS (SELECT unnest(['z', 'percent', 'threshold', 'drop', 'new']) AS clause),
picks AS (
    SELECT record_id IN (SELECT record_id FROM anomaly_cases WHERE status = 'resolved') AS confirmed,
           record_id IN (SELECT record_id FROM anomaly_cases WHERE status = 'false_positive') AS dismissed,
           unnest([if(abs(z) > 2.5, 'z', NULL), if(2 * abs(scaled) > abs(history), 'percent', NULL),
                   if(over_limits, 'threshold', NULL), if(dropped, 'drop', NULL), if(is_new, 'new', NULL)]) AS clause
    FROM scored_records
)
SELECT clause, count(confirmed) AS flagged, count(*) FILTER (confirmed) AS resolved,
       count(*) FILTER (dismissed) AS false_positives,
       resolved / nullif(resolved + false_positives, 0) AS confirmed_share
FROM clauses LEFT JOIN picks USING (clause) GROUP BY clause
