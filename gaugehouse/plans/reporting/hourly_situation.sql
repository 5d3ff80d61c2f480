SELECT report_hour, station_code, station_name_th, basin_name_th, province_name_th, agency_name_th,
       rainfall_1h_mm, water_level_m_msl, discharge_cms, channel_capacity_percent, water_situation,
       is_complete
FROM {report_rows}
