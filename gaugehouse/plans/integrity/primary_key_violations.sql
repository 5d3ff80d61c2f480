SELECT table_name, key_text, count(*) AS row_count
FROM (
    SELECT 'agency' AS table_name, agency_code AS key_text FROM agency
    UNION ALL SELECT 'basin', basin_code FROM basin
    UNION ALL SELECT 'province', province_code FROM province
    UNION ALL SELECT 'quality_flag', quality_code FROM quality_flag
    UNION ALL SELECT 'station', station_id::VARCHAR FROM station
    UNION ALL SELECT 'station_rule', key_text FROM {keyed_rules}
    UNION ALL SELECT 'rainfall_15min', rainfall_id::VARCHAR FROM rainfall_15min
    UNION ALL SELECT 'water_level_hourly', water_level_id::VARCHAR FROM water_level_hourly
)
GROUP BY ALL HAVING count(*) > 1
