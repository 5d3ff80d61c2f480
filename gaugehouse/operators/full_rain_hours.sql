SELECT station_id, date_trunc('hour', observed_at) AS report_hour, sum(rainfall_mm) AS rain
FROM {good_rain} GROUP BY ALL HAVING count(*) = 4
