WITH standing AS (
    SELECT cycle_id, cycle_number, bill_year * 12 + bill_month - 1 AS m FROM billing_cycles
    WHERE bill_month BETWEEN 1 AND 12 AND bill_year BETWEEN 1 AND 9999 AND status IS DISTINCT FROM 'void'
), calendar AS (
    SELECT m, make_date(m // 12, m % 12 + 1, 1) AS month_start
    FROM (SELECT unnest(generate_series(min(m), max(m))) AS m FROM standing)
), due AS (
    SELECT DISTINCT feed_id, cycle_number, m, month_start
    FROM feed_schedules JOIN calendar
        ON valid_from <= month_start AND (valid_to IS NULL OR valid_to >= last_day(month_start))
)
SELECT feed_id, cycle_number, month_start
FROM due ANTI JOIN (FROM standing JOIN cycle_feeds USING (cycle_id)) USING (feed_id, cycle_number, m)
