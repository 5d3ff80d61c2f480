SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM (
    SELECT 'station' AS table_name, 'basin_code' AS column_name, basin_code AS missing_value
    FROM station ANTI JOIN basin USING (basin_code)
    UNION ALL SELECT 'station', 'province_code', province_code
    FROM station ANTI JOIN province USING (province_code)
    UNION ALL SELECT 'station', 'agency_code', agency_code
    FROM station ANTI JOIN agency USING (agency_code)
    UNION ALL SELECT 'station_rule', 'station_id', station_id::VARCHAR
    FROM station_rule ANTI JOIN station USING (station_id)
    UNION ALL SELECT table_name, 'station_id', station_id::VARCHAR
    FROM {all_readings} r ANTI JOIN station USING (station_id)
    UNION ALL SELECT table_name, 'quality_code', quality_code
    FROM {all_readings} r ANTI JOIN quality_flag USING (quality_code)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
