SELECT station_id, observed_at, rainfall_mm
FROM {current_rain} JOIN quality_flag USING (quality_code)
WHERE usable_for_report AND rainfall_mm >= 0
