SELECT station_id, report_hour::DATE AS report_date,
       count(*)::INT AS station_hours,
       (count(*) FILTER (is_complete))::INT AS complete_hours,
       (sum(rainfall_1h_mm) FILTER (is_complete))::DECIMAL(18, 2) AS rainfall_mm,
       min(water_level_m_msl) FILTER (is_complete) AS min_level,
       max(water_level_m_msl) FILTER (is_complete) AS max_level,
       first(report_hour ORDER BY water_level_m_msl DESC, report_hour)
           FILTER (is_complete AND water_level_m_msl IS NOT NULL) AS peak_hour,
       (3600 * sum(discharge_cms) FILTER (is_complete))::DECIMAL(18, 2) AS outflow_m3,
       (count(*) FILTER (is_complete AND water_situation = 'OVER_BANK'))::INT AS over_bank_hours
FROM {current_report_rows} GROUP BY ALL
