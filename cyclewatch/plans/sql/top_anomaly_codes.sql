SELECT billing_code, bill_type, count(*) AS case_count,
       (row_number() OVER (ORDER BY count(*) DESC, billing_code, bill_type))::INT AS position
FROM anomaly_cases GROUP BY billing_code, bill_type QUALIFY position <= 10
