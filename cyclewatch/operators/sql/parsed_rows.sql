-- Sheet rows with the six amounts, oldest first, as exact decimals; text that is no numeral is null.
SELECT *, [
    CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN try_cast(trim(cell, ' ') AS DECIMAL(32, 10)) END
    FOR cell IN [amount_5_ago, amount_4_ago, amount_3_ago, amount_2_ago, amount_1_ago, active_amount]
] AS amounts,
bill_year IS NULL OR bill_month IS NULL OR cycle_number IS NULL OR bill_type IS NULL OR billing_code IS NULL
    AS incomplete
FROM sheet_rows
