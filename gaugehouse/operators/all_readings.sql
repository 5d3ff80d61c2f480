-- Both reading tables under common column names.
SELECT 'rainfall_15min' AS table_name, rainfall_id AS reading_id, station_id, observed_at,
       rainfall_mm::DECIMAL(9, 3) AS reading_value, quality_code, received_at
FROM rainfall_15min
UNION ALL
SELECT 'water_level_hourly', water_level_id, station_id, observed_at,
       water_level_m_msl, quality_code, received_at
FROM water_level_hourly
