SELECT record_id, (row_number() OVER (ORDER BY cycle_id DESC, record_id))::INT AS position, billing_code, bill_type,
       coalesce(format('${:,}', round_even(active_amount, 0)::BIGINT), 'N/A') AS active_text,
       coalesce(format('${:,}', round_even(average, 0)::BIGINT), 'N/A') AS average_text,
       coalesce((round_even((scaled * 100000)::DOUBLE / nullif(history * 100, 0)::DOUBLE, 0)::DECIMAL(30, 0) * 0.1)
                || '%', 'N/A') AS change_text
FROM scored_records WHERE flagged QUALIFY position <= 10
