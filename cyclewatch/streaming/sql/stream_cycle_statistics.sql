SELECT file_id, count(*) AS total_records, avg(diff) AS mean_diff, stddev_samp(diff) AS stddev_diff,
       count(*) FILTER (abs(z) > 2.5) AS z_outliers, count(*) FILTER (flagged) AS anomaly_count
FROM scored_rows GROUP BY file_id
