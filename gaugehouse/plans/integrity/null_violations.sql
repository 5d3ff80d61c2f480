SELECT table_name, key_text, null_columns, count(*) AS row_count
FROM (
    SELECT 'station' AS table_name, station_id::VARCHAR AS key_text,
           concat_ws(',', if(basin_code IS NULL, 'basin_code', NULL),
                     if(province_code IS NULL, 'province_code', NULL),
                     if(agency_code IS NULL, 'agency_code', NULL)) AS null_columns
    FROM station
    UNION ALL
    SELECT 'station_rule', key_text,
           concat_ws(',', if(riverbed_level_m_msl IS NULL, 'riverbed_level_m_msl', NULL),
                     if(bank_level_m_msl IS NULL, 'bank_level_m_msl', NULL),
                     if(rule_version IS NULL, 'rule_version', NULL))
    FROM {keyed_rules}
    UNION ALL
    SELECT 'rainfall_15min', rainfall_id::VARCHAR,
           concat_ws(',', if(station_id IS NULL, 'station_id', NULL),
                     if(observed_at IS NULL, 'observed_at', NULL),
                     if(quality_code IS NULL, 'quality_code', NULL),
                     if(received_at IS NULL, 'received_at', NULL))
    FROM rainfall_15min
    UNION ALL
    SELECT 'water_level_hourly', water_level_id::VARCHAR,
           concat_ws(',', if(station_id IS NULL, 'station_id', NULL),
                     if(observed_at IS NULL, 'observed_at', NULL),
                     if(vertical_datum IS NULL, 'vertical_datum', NULL),
                     if(quality_code IS NULL, 'quality_code', NULL),
                     if(received_at IS NULL, 'received_at', NULL))
    FROM water_level_hourly
)
WHERE null_columns != ''
GROUP BY ALL
