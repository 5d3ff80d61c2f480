SELECT * FROM (
    SELECT (SELECT count(*) FROM agency) AS agency,
           (SELECT count(*) FROM basin) AS basin,
           (SELECT count(*) FROM province) AS province,
           (SELECT count(*) FROM quality_flag) AS quality_flag,
           (SELECT count(*) FROM station) AS station,
           (SELECT count(*) FROM station_rule) AS station_rule,
           (SELECT count(*) FROM rainfall_15min) AS rainfall_15min,
           (SELECT count(*) FROM water_level_hourly) AS water_level_hourly,
           (SELECT count(*) FROM {report_rows}) AS vw_hourly_situation
) UNPIVOT (row_count FOR object_name IN (COLUMNS(*)))
