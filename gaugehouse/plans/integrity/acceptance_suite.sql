WITH expected_above_zero(check_name, found) AS (
    SELECT 'rows_' || object_name, row_count
    FROM {row_counts} WHERE object_name != 'vw_hourly_situation'
    UNION ALL SELECT 'null_rain', count(*) - count(rainfall_mm) FROM rainfall_15min
    UNION ALL SELECT 'suspect_rain', count(*) FILTER (quality_code = 'S') FROM rainfall_15min
    UNION ALL SELECT 'foreign_datum', count(*) FILTER (vertical_datum != 'VD1968')
    FROM water_level_hourly
    UNION ALL SELECT 'incomplete_hours', count(*) FILTER (NOT is_complete) FROM {report_rows}
), expected_times(check_name, found, expected) AS (
    SELECT 'rain_first', min(observed_at), TIMESTAMP '2024-02-27 00:00:00' FROM rainfall_15min
    UNION ALL SELECT 'rain_last', max(observed_at), '2024-03-11 23:45:00' FROM rainfall_15min
    UNION ALL SELECT 'level_first', min(observed_at), '2024-02-27 00:00:00' FROM water_level_hourly
    UNION ALL SELECT 'level_last', max(observed_at), '2024-03-11 23:00:00' FROM water_level_hourly
)
SELECT check_name, found AS count_value, NULL::TIMESTAMP AS time_value, found > 0 AS passed
FROM expected_above_zero
UNION ALL SELECT 'rows_report', count(*), NULL, count(*) = (SELECT count(*) FROM water_level_hourly)
FROM {report_rows}
UNION ALL SELECT 'duplicate_keys', count(*), NULL, count(*) = 0 FROM {grain_violations}
UNION ALL SELECT check_name, NULL, found, (found = expected::TIMESTAMP) IS TRUE FROM expected_times
