SELECT basin_code, rain_date,
       (row_number() OVER (PARTITION BY basin_code, rain_date
                           ORDER BY rainfall_mm DESC, station_id))::INT AS rain_rank,
       station_id, station_code, rainfall_mm, counted_hours
FROM (SELECT station_id, report_hour::DATE AS rain_date, sum(rain)::DECIMAL(18, 2) AS rainfall_mm,
             count(*)::INT AS counted_hours
      FROM {full_rain_hours} GROUP BY ALL)
JOIN station USING (station_id) JOIN basin USING (basin_code)
WHERE rainfall_mm > 0
QUALIFY rain_rank <= 5
