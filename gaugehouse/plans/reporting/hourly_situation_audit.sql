SELECT report_hour, station_code, station_name_th, basin_name_th, province_name_th, agency_name_th,
       TRY_CAST(rainfall_1h_mm AS DECIMAL(10, 2)) AS rainfall_1h_mm, reading_count, usable_count,
       water_level_m_msl, discharge_cms, channel_capacity_percent, water_situation, rule_version,
       is_complete
FROM {report_rows}
