SELECT cycle_id, bill_type, status, coalesce(records, 0) AS total_records, coalesce(hits, 0) AS cycle_anomalies,
       coalesce(type_hits, 0) AS anomaly_count, avg_deviation, avg_percent_change
FROM billing_cycles
LEFT JOIN (SELECT cycle_id, count(*) AS records, count(*) FILTER (flagged) AS hits FROM scored_records GROUP BY ALL)
    USING (cycle_id)
LEFT JOIN (
    SELECT cycle_id, bill_type, count(*) AS type_hits, avg(diff) AS avg_deviation,
           avg(diff / nullif(average, 0)) AS avg_percent_change
    FROM scored_records WHERE flagged GROUP BY ALL
) USING (cycle_id)
