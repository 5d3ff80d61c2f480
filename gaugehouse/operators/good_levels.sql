SELECT station_id, observed_at, water_level_id, water_level_m_msl, discharge_cms
FROM {current_levels}
JOIN quality_flag USING (quality_code)
JOIN station USING (station_id, vertical_datum)
WHERE usable_for_report AND water_level_m_msl IS NOT NULL
  AND observed_at = date_trunc('hour', observed_at)
