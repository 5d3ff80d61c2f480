SELECT DISTINCT table_name, key_text, cell[1] AS column_name,
       length(cell[2])::INT AS actual_length, cell[3] AS allowed_length
FROM (
    SELECT 'agency' AS table_name, agency_code AS key_text,
           unnest([('agency_code', agency_code, 10),
                   ('agency_name_th', agency_name_th, 200)]) AS cell
    FROM agency
    UNION ALL SELECT 'basin', basin_code,
           unnest([('basin_code', basin_code, 2), ('basin_name_th', basin_name_th, 100)])
    FROM basin
    UNION ALL SELECT 'province', province_code,
           unnest([('province_code', province_code, 2),
                   ('province_name_th', province_name_th, 100)])
    FROM province
    UNION ALL SELECT 'quality_flag', quality_code,
           unnest([('quality_code', quality_code, 1), ('quality_name_th', quality_name_th, 100)])
    FROM quality_flag
    UNION ALL SELECT 'station', station_id::VARCHAR,
           unnest([('station_code', station_code, 20), ('station_name_th', station_name_th, 200),
                   ('basin_code', basin_code, 2), ('province_code', province_code, 2),
                   ('agency_code', agency_code, 10), ('vertical_datum', vertical_datum, 20)])
    FROM station
    UNION ALL SELECT 'station_rule', key_text, ('rule_version', rule_version, 40)
    FROM {keyed_rules}
    UNION ALL SELECT 'rainfall_15min', rainfall_id::VARCHAR, ('quality_code', quality_code, 1)
    FROM rainfall_15min
    UNION ALL SELECT 'water_level_hourly', water_level_id::VARCHAR,
           unnest([('vertical_datum', vertical_datum, 20), ('quality_code', quality_code, 1)])
    FROM water_level_hourly
)
WHERE actual_length > allowed_length
