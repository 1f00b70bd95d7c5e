WITH RECURSIVE passes AS (
    SELECT record_id, cycle_id, diff, 1 AS found_in_round, z FROM scored_records WHERE diff IS NOT NULL
    UNION ALL
    SELECT record_id, cycle_id, diff, found_in_round + 1,
           CASE WHEN min(diff) OVER load < max(diff) OVER load
                THEN (diff - avg(diff) OVER load) / stddev_samp(diff) OVER load END
    FROM passes WHERE abs(z) <= 2.5 AND found_in_round < 5 WINDOW load AS (PARTITION BY cycle_id)
)
SELECT record_id, cycle_id, found_in_round, z AS z_score FROM passes WHERE abs(z) > 2.5
