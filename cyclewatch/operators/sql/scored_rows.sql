-- Sheet rows under the statistical rule. Limits are tested on the change times the number of months.
WITH summed AS (
    SELECT *, amounts[6] AS active, list_sum(amounts[1:5]) AS history, list_count(amounts[1:5]) AS months
    FROM parsed_rows
), changed AS (
    SELECT *, active * months::TINYINT - history AS scaled, history::DOUBLE / months AS average,
           (scaled * (60 // greatest(months, 1))::TINYINT)::DOUBLE / 60 AS diff,
           coalesce(active, 0) = 0 AND months > 0 AS dropped, active IS NOT NULL AND months = 0 AS is_new
    FROM summed
), standardized AS (
    SELECT *, CASE WHEN min(diff) OVER file < max(diff) OVER file
                   THEN (diff - avg(diff) OVER file) / stddev_samp(diff) OVER file END AS z
    FROM changed WINDOW file AS (PARTITION BY file_id)
)
SELECT *, coalesce(abs(z) > 2.5 OR 2 * abs(scaled) > abs(history) OR dropped OR is_new, false) AS flagged
FROM standardized
