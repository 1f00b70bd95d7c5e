-- One row per setting, with the limit that is in force if it has a default.
WITH defaults(config_name, default_value) AS (
    VALUES ('z_score_threshold', '2.5'), ('percent_change_threshold', '0.5'),
           ('sec_absolute_threshold', '50000'), ('acr_absolute_threshold', '25000'),
           ('sub_absolute_threshold', '50000'), ('add_absolute_threshold', '25000'),
           ('sec_percent_threshold', '0.25'), ('acr_percent_threshold', '0.25'),
           ('sub_percent_threshold', '0.25'), ('add_percent_threshold', '0.25')
), latest AS (
    SELECT * FROM config_changes
    QUALIFY row_number() OVER (PARTITION BY config_name ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT config_name, change_id, coalesce(config_value, default_value) AS written,
       CASE WHEN regexp_full_match(written, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(try_cast(written AS DOUBLE)) THEN try_cast(written AS DOUBLE) END AS numeric_value,
       try_cast(coalesce(numeric_value::VARCHAR, default_value) AS DECIMAL(18, 6)) AS in_force
FROM defaults FULL JOIN latest USING (config_name)
