WITH found AS (
    SELECT 'null_rain' AS case_name, station_id, observed_at
    FROM rainfall_15min WHERE rainfall_mm IS NULL
    UNION ALL SELECT 'suspect_rain', station_id, observed_at
    FROM rainfall_15min WHERE quality_code = 'S'
    UNION ALL SELECT 'foreign_datum', station_id, observed_at
    FROM water_level_hourly WHERE vertical_datum != 'VD1968'
    UNION ALL SELECT 'incomplete_hours', station_id, report_hour
    FROM {report_rows} WHERE NOT is_complete
)
SELECT case_name, found.case_name IS NOT NULL AS present, station_id, observed_at
FROM unnest(['null_rain', 'suspect_rain', 'foreign_datum', 'incomplete_hours']) cases(case_name)
LEFT JOIN found USING (case_name)
QUALIFY row_number() OVER (
    PARTITION BY case_name
    ORDER BY station_id IS NULL OR observed_at IS NULL, observed_at NULLS FIRST,
             station_id NULLS FIRST) = 1
