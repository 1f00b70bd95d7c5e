WITH grid AS (
    SELECT *, unnest([10, 25, 50, 100]) AS percent_limit FROM (
        SELECT *, unnest([10000, 25000, 50000, 100000]) AS absolute_limit
        FROM unnest(['SEC', 'ACR', 'SUB', 'ADD']) types(bill_type)
    )
), tests AS (
    SELECT *, abs(scaled) >= absolute_limit * months AND 100 * abs(scaled) >= percent_limit * abs(history) AS hit
    FROM grid LEFT JOIN scored_records USING (bill_type)
)
SELECT bill_type, absolute_limit, percent_limit, count(diff) AS tested, count(*) FILTER (hit) AS flagged,
       count(DISTINCT billing_code) FILTER (hit) AS flagged_codes
FROM tests GROUP BY ALL
