-- The cycles processed within six calendar months of the latest one.
SELECT * FROM billing_cycles WHERE processed_at >= (SELECT max(processed_at) - INTERVAL 6 MONTH FROM billing_cycles)
