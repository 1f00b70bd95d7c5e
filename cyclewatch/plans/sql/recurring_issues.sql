WITH months AS (
    SELECT billing_code, bill_type, make_date(bill_year, bill_month, 1) AS m, count(*) AS n
    FROM scored_records WHERE breach AND bill_month BETWEEN 1 AND 12 GROUP BY ALL
), starts AS (
    SELECT *, m - INTERVAL 1 MONTH
              IS DISTINCT FROM lag(m) OVER (PARTITION BY billing_code, bill_type ORDER BY m) AS fresh
    FROM months
), streaks AS (
    SELECT *, max(m) FILTER (fresh) OVER (PARTITION BY billing_code, bill_type ORDER BY m) AS first_month FROM starts
)
SELECT billing_code, bill_type, first_month, max(m) AS last_month, count(*)::INT AS months, sum(n)::BIGINT AS breaches
FROM streaks GROUP BY ALL HAVING count(*) >= 3
