SELECT record_id, (row_number() OVER (ORDER BY cycle_id DESC, record_id))::INT AS position, cycle_id, billing_code,
       bill_type, active_amount, description
FROM billing_data QUALIFY position <= 100
