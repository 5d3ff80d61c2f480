WITH held AS {observation_load}, forms AS (
    FROM station_change
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY received_at DESC NULLS LAST, change_id DESC) = 1
), registered AS (
    SELECT station_id FROM station
    UNION SELECT station_id FROM forms WHERE station_id IS NOT NULL AND cancelled IS NOT TRUE
), flags AS (
    SELECT quality_code FROM quality_flag UNION SELECT quality_code FROM quality_flag_change
), delivered AS (
    SELECT 'rainfall_15min' AS table_name, rainfall_id AS reading_id, * FROM rainfall_15min
    UNION BY NAME
    SELECT 'water_level_hourly' AS table_name, water_level_id AS reading_id, *
    FROM water_level_hourly
), judged AS (
    SELECT d.*, reason AS old_reason,
           CASE WHEN reason IN ('missing_field', 'too_long') THEN reason
                WHEN d.station_id NOT IN (FROM registered) THEN 'unknown_station'
                WHEN quality_code NOT IN (FROM flags) THEN 'unknown_quality'
                WHEN rainfall_mm < 0 THEN 'negative_rain' END AS fault
    FROM delivered d LEFT JOIN held USING (table_name, reading_id)
)
SELECT table_name, reading_id, station_id, observed_at, old_reason,
       coalesce(fault, if(row_number() OVER rivals = 1, 'released', 'duplicate_key')) AS outcome
FROM judged
WINDOW rivals AS (PARTITION BY table_name, fault, station_id, observed_at
                  ORDER BY old_reason IS NOT NULL, received_at, reading_id)
QUALIFY old_reason IS NOT NULL
