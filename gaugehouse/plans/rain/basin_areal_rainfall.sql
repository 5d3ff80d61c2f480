SELECT basin_code, report_hour, count(*) AS gauge_count, count(*) FILTER (rain > 0) AS wet_gauges,
       avg(rain) AS mean_rain_mm, max(rain)::DECIMAL(18, 2) AS max_rain_mm,
       sum(avg(rain)) OVER (PARTITION BY basin_code ORDER BY report_hour) AS cumulative_mm
FROM {full_rain_hours} JOIN station USING (station_id) JOIN basin USING (basin_code)
GROUP BY 1, 2
