WITH cleaned AS (
    SELECT row_id, [amount_5_ago, amount_4_ago, amount_3_ago, amount_2_ago, amount_1_ago, active_amount] AS cells, [
        CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
              AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
        FOR cell IN cells
    ] AS v
    FROM sheet_rows
)
SELECT row_id, v[1] AS amount_5_ago, v[2] AS amount_4_ago, v[3] AS amount_3_ago, v[4] AS amount_2_ago,
       v[5] AS amount_1_ago, v[6] AS active_amount,
       (len([cell FOR cell IN cells IF trim(cell, ' ') <> '']) - list_count(v))::INT AS bad_cells
FROM cleaned
