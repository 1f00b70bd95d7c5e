SELECT config_name, written AS config_value, numeric_value, change_id FROM current_settings
