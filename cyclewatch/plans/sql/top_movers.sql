WITH moves AS (
    SELECT bill_year, bill_month, bill_type, billing_code,
           sum(active_amount - amount_1_ago)::DECIMAL(25, 2) AS net_change
    FROM billing_data WHERE bill_month BETWEEN 1 AND 12 AND billing_code <> 'Grand Total'
    GROUP BY ALL HAVING net_change <> 0
)
SELECT bill_year, bill_month, bill_type, billing_code,
       (row_number() OVER (peers ORDER BY abs(net_change) DESC, billing_code))::INT AS position, net_change,
       abs(net_change)::DOUBLE / (sum(abs(net_change)) OVER peers)::DOUBLE AS movement_share
FROM moves WINDOW peers AS (PARTITION BY bill_year, bill_month, bill_type) QUALIFY position <= 10
