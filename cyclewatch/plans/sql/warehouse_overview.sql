SELECT (SELECT count(*) FROM billing_cycles) AS total_cycles, count(*) AS total_records,
       (SELECT count(*) FROM billing_codes) AS master_codes, count(DISTINCT billing_code) AS unique_codes,
       count(DISTINCT bill_type) AS bill_types, (SELECT max(processed_at) FROM billing_cycles) AS last_processed_at
FROM billing_data
