-- Stored records under both rules. Limits are tested on the change times the number of months.
WITH summed AS (
    SELECT *, [amount_5_ago, amount_4_ago, amount_3_ago, amount_2_ago, amount_1_ago] AS past,
           list_sum(past) AS history, list_count(past) AS months,
           CASE WHEN bill_type IN ('SEC', 'SUB') THEN 50000 WHEN bill_type IN ('ACR', 'ADD') THEN 25000 END AS dollars
    FROM billing_data
), changed AS (
    SELECT *, active_amount * months::TINYINT - history AS scaled, history::DOUBLE / months AS average,
           (scaled * (60 // greatest(months, 1))::TINYINT)::DOUBLE / 60 AS diff,
           coalesce(active_amount, 0) = 0 AND months > 0 AS dropped,
           active_amount IS NOT NULL AND months = 0 AS is_new
    FROM summed
), standardized AS (
    SELECT *, CASE WHEN min(diff) OVER load < max(diff) OVER load
                   THEN (diff - avg(diff) OVER load) / stddev_samp(diff) OVER load END AS z
    FROM changed WINDOW load AS (PARTITION BY cycle_id)
)
SELECT *, coalesce(abs(z) > 2.5 OR 2 * abs(scaled) > abs(history) OR dropped OR is_new, false) AS flagged,
       coalesce(abs(scaled) >= dollars * months AND 4 * abs(scaled) >= abs(history), false) AS over_limits,
       over_limits AND history > 0 AS breach
FROM standardized
