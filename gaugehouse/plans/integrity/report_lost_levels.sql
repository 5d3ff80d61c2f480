SELECT DISTINCT water_level_id, l.station_id, observed_at,
       CASE WHEN station_code IS NULL THEN 'no_station'
            WHEN basin_name_th IS NULL THEN 'no_basin'
            WHEN province_name_th IS NULL THEN 'no_province'
            WHEN agency_name_th IS NULL THEN 'no_agency'
            WHEN usable_for_report IS NULL THEN 'no_quality_flag'
            WHEN observed_at IS NULL THEN 'no_time'
            ELSE 'no_rule' END AS reason
FROM water_level_hourly l
LEFT JOIN station USING (station_id)
LEFT JOIN basin USING (basin_code)
LEFT JOIN province USING (province_code)
LEFT JOIN agency USING (agency_code)
LEFT JOIN quality_flag USING (quality_code)
WHERE water_level_id NOT IN (SELECT water_level_id FROM {report_rows})
