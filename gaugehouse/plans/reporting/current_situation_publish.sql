SELECT station_id, report_hour, station_code, rainfall_1h_mm, water_level_m_msl, discharge_cms,
       channel_capacity_percent, water_situation, is_complete
FROM {current_report_rows}
