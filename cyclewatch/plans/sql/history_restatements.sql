WITH sums AS (
    SELECT bill_type, billing_code, cycle_number, make_date(bill_year, bill_month, 1) AS month_start,
           sum(amount_1_ago)::DECIMAL(25, 2) AS reported, sum(active_amount)::DECIMAL(25, 2) AS billed
    FROM billing_data WHERE bill_month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT bill_type, billing_code, cycle_number, later.month_start, later.reported, earlier.billed AS stored,
       (later.reported - earlier.billed)::DECIMAL(25, 2) AS difference
FROM sums later JOIN sums earlier USING (bill_type, billing_code, cycle_number)
WHERE earlier.month_start + INTERVAL 1 MONTH = later.month_start AND later.reported <> earlier.billed
