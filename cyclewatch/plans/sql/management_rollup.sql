WITH by_period AS (
    SELECT *, unnest([printf('%04d-%02d', bill_year, bill_month), printf('%04d', bill_year), 'all']) AS period
    FROM reviewed_records
    WHERE bill_month BETWEEN 1 AND 12 AND bill_type IN ('SEC', 'ACR', 'SUB', 'ADD') AND billing_code <> 'Grand Total'
)
SELECT period, bill_type, count(*) AS record_count, count(DISTINCT billing_code) AS code_count,
       count(*) FILTER (has_case) AS case_count, coalesce(sum(active_amount), 0)::DECIMAL(25, 2) AS total_amount,
       case_count / record_count AS case_rate
FROM (SELECT * REPLACE (unnest([bill_type, 'all']) AS bill_type) FROM by_period) GROUP BY period, bill_type
