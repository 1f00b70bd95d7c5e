WITH monthly AS (
    SELECT bill_type, billing_code, cycle_number, bill_year * 12 + bill_month - 1 AS m,
           sum(active_amount)::DECIMAL(25, 2) AS amount
    FROM billing_data WHERE bill_month BETWEEN 1 AND 12 AND active_amount IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT bill_type, billing_code, cycle_number, unnest(generate_series(min(m), (SELECT max(m) FROM monthly))) AS m
    FROM monthly GROUP BY bill_type, billing_code, cycle_number
)
SELECT bill_type, billing_code, cycle_number, make_date(m // 12, m % 12 + 1, 1) AS month_start,
       lag(amount, 5) OVER series AS amount_5_ago, lag(amount, 4) OVER series AS amount_4_ago,
       lag(amount, 3) OVER series AS amount_3_ago, lag(amount, 2) OVER series AS amount_2_ago,
       lag(amount, 1) OVER series AS amount_1_ago, amount AS active_amount,
       avg(amount) OVER (series ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rolling_average
FROM calendar LEFT JOIN monthly USING (bill_type, billing_code, cycle_number, m)
WINDOW series AS (PARTITION BY bill_type, billing_code, cycle_number ORDER BY m)
QUALIFY amount IS NOT NULL OR rolling_average IS NOT NULL
