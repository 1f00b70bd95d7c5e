WITH running AS (
    SELECT *, (sum(total_amount) OVER (PARTITION BY bill_type, bill_year ORDER BY bill_month))::DECIMAL(25, 2) AS ytd
    FROM type_months
)
SELECT t.bill_type, t.bill_year, t.bill_month, t.total_amount, t.ytd AS ytd_amount, p.total_amount AS prior_total,
       p.ytd AS prior_ytd, (t.total_amount - p.total_amount)::DOUBLE / nullif(p.total_amount, 0)::DOUBLE AS yoy_ratio
FROM running t
LEFT JOIN running p ON p.bill_type = t.bill_type AND p.bill_year + 1 = t.bill_year AND p.bill_month = t.bill_month
