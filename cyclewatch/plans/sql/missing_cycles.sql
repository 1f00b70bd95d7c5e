WITH loads AS (
    SELECT DISTINCT coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS feed, cycle_number,
           bill_year * 12 + bill_month - 1 AS m
    FROM billing_cycles WHERE bill_month BETWEEN 1 AND 12 AND file_path IS NOT NULL AND status IS DISTINCT FROM 'void'
), due AS (
    SELECT feed, cycle_number, unnest(generate_series(min(m), (SELECT max(m) FROM loads))) AS m
    FROM loads GROUP BY feed, cycle_number
), missed AS (
    SELECT *, make_date(m // 12, m % 12 + 1, 1) AS month_start,
           m - row_number() OVER (PARTITION BY feed, cycle_number ORDER BY m) AS gap
    FROM due ANTI JOIN loads USING (feed, cycle_number, m)
)
SELECT feed, cycle_number, min(month_start) AS first_month, max(month_start) AS last_month, count(*) AS months
FROM missed GROUP BY feed, cycle_number, gap
