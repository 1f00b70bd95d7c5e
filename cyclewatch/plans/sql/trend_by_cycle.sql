WITH totals AS (
    SELECT cycle_number, make_date(bill_year, bill_month, 1) AS month_start, count(*) AS record_count,
           coalesce(sum(active_amount), 0)::DECIMAL(25, 2) AS total_amount, avg(flagged::INT) AS anomaly_rate
    FROM scored_records WHERE bill_month BETWEEN 1 AND 12 AND billing_code <> 'Grand Total' GROUP BY ALL
)
SELECT t.cycle_number, t.month_start, t.record_count, t.total_amount,
       (t.total_amount - p.total_amount)::DOUBLE / nullif(p.total_amount, 0)::DOUBLE AS change_ratio,
       t.anomaly_rate, p.anomaly_rate AS previous_rate
FROM totals t
LEFT JOIN totals p ON p.cycle_number = t.cycle_number AND p.month_start + INTERVAL 1 MONTH = t.month_start
