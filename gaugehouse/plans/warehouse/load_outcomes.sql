-- What becomes of each different delivered row, under the standard and the strict schema.
WITH modes(strict) AS (VALUES (false), (true)),
agencies AS (
    SELECT *, if(length(agency_code) > 10 OR length(agency_name_th) > 200, 'too_long', 'loaded')
        AS outcome
    FROM agency
), basins AS (
    SELECT *, if(length(basin_code) > 2 OR length(basin_name_th) > 100, 'too_long', 'loaded')
        AS outcome
    FROM basin
), provinces AS (
    SELECT *, if(length(province_code) > 2 OR length(province_name_th) > 100, 'too_long', 'loaded')
        AS outcome
    FROM province
), flags AS (
    SELECT *, if(length(quality_code) > 1 OR length(quality_name_th) > 100, 'too_long', 'loaded')
        AS outcome
    FROM quality_flag
), station_faults AS (
    SELECT strict, station_id, station_code,
           CASE WHEN strict AND basin_code || province_code || agency_code IS NULL
                    THEN 'missing_field'
                WHEN length(station_code) > 20 OR length(station_name_th) > 200
                  OR length(basin_code) > 2 OR length(province_code) > 2
                  OR length(agency_code) > 10 OR length(vertical_datum) > 20 THEN 'too_long'
                WHEN basin_code NOT IN (SELECT basin_code FROM basins WHERE outcome = 'loaded')
                  OR agency_code NOT IN (SELECT agency_code FROM agencies WHERE outcome = 'loaded')
                  OR province_code NOT IN (
                      SELECT province_code FROM provinces WHERE outcome = 'loaded') THEN 'orphan'
           END AS fault
    FROM station, modes
), stations AS (
    SELECT *,
           row_number() OVER (PARTITION BY strict, fault, station_code ORDER BY station_id) AS place
    FROM station_faults
), registered AS (
    SELECT strict, station_id, true AS is_registered FROM stations WHERE fault IS NULL AND place = 1
), rules AS (
    SELECT strict, station_id, effective_from, copies, 1 AS place,
           CASE WHEN strict AND (riverbed_level_m_msl + bank_level_m_msl IS NULL
                                 OR rule_version IS NULL) THEN 'missing_field'
                WHEN length(rule_version) > 40 THEN 'too_long'
                WHEN strict AND (riverbed_level_m_msl >= bank_level_m_msl
                                 OR effective_to <= effective_from) THEN 'failed_check'
                WHEN is_registered IS NULL THEN 'orphan' END AS fault
    FROM (SELECT r.*, strict, count(*) - 1 AS copies FROM station_rule r, modes GROUP BY ALL)
    LEFT JOIN registered USING (strict, station_id)
), delivered AS (
    SELECT 'rainfall_15min' AS table_name, rainfall_id AS id, '' AS vertical_datum, *
    FROM rainfall_15min
    UNION ALL BY NAME
    SELECT 'water_level_hourly' AS table_name, water_level_id AS id, * FROM water_level_hourly
), reading_faults AS (
    SELECT *,
           CASE WHEN strict AND (station_id IS NULL OR observed_at IS NULL OR received_at IS NULL
                                 OR quality_code || vertical_datum IS NULL) THEN 'missing_field'
                WHEN length(quality_code) > 1 OR length(vertical_datum) > 20 THEN 'too_long'
                WHEN strict AND rainfall_mm < 0 THEN 'failed_check'
                WHEN station_id IS NOT NULL AND is_registered IS NULL
                  OR quality_code NOT IN (SELECT quality_code FROM flags WHERE outcome = 'loaded')
                    THEN 'orphan' END AS fault
    FROM (SELECT d.*, strict, count(*) - 1 AS copies FROM delivered d, modes GROUP BY ALL)
    LEFT JOIN registered USING (strict, station_id)
), readings AS (
    SELECT strict, table_name, id, copies, fault,
           row_number() OVER (PARTITION BY strict, table_name, fault, station_id, observed_at
                              ORDER BY received_at DESC NULLS LAST, id DESC) AS place
    FROM reading_faults
), judged AS (
    SELECT 'station' AS table_name, 0 AS copies, * FROM stations
    UNION ALL BY NAME SELECT 'station_rule' AS table_name, * FROM rules
    UNION ALL BY NAME SELECT * FROM readings
)
SELECT strict, table_name, coalesce(fault, if(place = 1, 'loaded', 'duplicate_key')) AS outcome,
       copies, station_id, effective_from, id
FROM judged
UNION ALL BY NAME
SELECT strict, 'agency' AS table_name, outcome, 0 AS copies FROM agencies, modes
UNION ALL BY NAME
SELECT strict, 'basin' AS table_name, outcome, 0 AS copies FROM basins, modes
UNION ALL BY NAME
SELECT strict, 'province' AS table_name, outcome, 0 AS copies FROM provinces, modes
UNION ALL BY NAME
SELECT strict, 'quality_flag' AS table_name, outcome, 0 AS copies FROM flags, modes
