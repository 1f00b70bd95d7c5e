WITH monthly AS (
    SELECT billing_code, bill_type, bill_year * 12 + bill_month AS m, sum(active_amount)::DOUBLE AS total
    FROM billing_data
    WHERE active_amount IS NOT NULL AND bill_month BETWEEN 1 AND 12 AND billing_code <> 'Grand Total' GROUP BY ALL
)
SELECT billing_code, bill_type, count(*)::INT AS months_used, regr_slope(total, m) AS monthly_slope,
       make_date(latest // 12, latest % 12 + 1, 1) AS forecast_month,
       regr_intercept(total, m - latest - 1) AS forecast_amount
FROM (SELECT *, max(m) OVER () AS latest FROM monthly) GROUP BY billing_code, bill_type, latest HAVING count(*) >= 3
