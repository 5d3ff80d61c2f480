SELECT DISTINCT r.*, if(usable_for_report, rainfall_mm, NULL) AS usable_mm
FROM rainfall_15min r JOIN quality_flag USING (quality_code) JOIN station USING (station_id)
WHERE observed_at IS NOT NULL AND received_at IS NOT NULL AND coalesce(rainfall_mm, 0) >= 0
