SELECT station_id, date_trunc('hour', observed_at) AS report_hour,
       sum(rainfall_mm) FILTER (usable_for_report) AS rainfall_1h_mm,
       count(*) AS reading_count,
       count(rainfall_mm) FILTER (usable_for_report) AS usable_count,
       reading_count = 4 AND usable_count = 4 AS rain_complete
FROM rainfall_15min JOIN quality_flag USING (quality_code)
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
GROUP BY 1, 2
