SELECT t.bill_type, t.month_start, t.total_amount, p.total_amount AS previous_total,
       (t.total_amount - p.total_amount)::DECIMAL(25, 2) AS change_amount,
       change_amount::DOUBLE / nullif(p.total_amount, 0)::DOUBLE AS change_ratio
FROM type_months t
LEFT JOIN type_months p ON p.bill_type = t.bill_type AND p.month_start + INTERVAL 1 MONTH = t.month_start
