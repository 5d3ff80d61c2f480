SELECT station_id, observed_at::DATE AS rain_date, sum(rainfall_mm) AS rain
FROM {good_rain} GROUP BY ALL HAVING count(*) BETWEEN 80 AND 96
