WITH delivered AS (
    SELECT 'rainfall_15min' AS table_name, rainfall_id AS reading_id, '' AS vertical_datum, *
    FROM rainfall_15min
    UNION BY NAME
    SELECT 'water_level_hourly' AS table_name, water_level_id AS reading_id, *
    FROM water_level_hourly
), judged AS (
    SELECT *,
           CASE WHEN station_id IS NULL OR observed_at IS NULL OR received_at IS NULL
                  OR quality_code || vertical_datum IS NULL THEN 'missing_field'
                WHEN length(quality_code) > 1 OR length(vertical_datum) > 20 THEN 'too_long'
                WHEN station_id NOT IN (SELECT station_id FROM station) THEN 'unknown_station'
                WHEN quality_code NOT IN (SELECT quality_code FROM quality_flag)
                    THEN 'unknown_quality'
                WHEN rainfall_mm < 0 THEN 'negative_rain' END AS fault
    FROM delivered
)
SELECT table_name, reading_id, station_id, observed_at, coalesce(fault, 'duplicate_key') AS reason
FROM judged
QUALIFY fault IS NOT NULL OR row_number() OVER (
    PARTITION BY table_name, fault, station_id, observed_at ORDER BY received_at, reading_id) > 1
