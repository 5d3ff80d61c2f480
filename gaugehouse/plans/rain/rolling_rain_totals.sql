SELECT station_id, observed_at,
       (sum(rainfall_mm) OVER (w RANGE INTERVAL 3599 SECOND PRECEDING))::DECIMAL(18, 2)
           AS rain_1h_mm,
       (sum(rainfall_mm) OVER (w RANGE INTERVAL 10799 SECOND PRECEDING))::DECIMAL(18, 2)
           AS rain_3h_mm,
       (sum(rainfall_mm) OVER (w RANGE INTERVAL 86399 SECOND PRECEDING))::DECIMAL(18, 2)
           AS rain_24h_mm,
       count(*) OVER (w RANGE INTERVAL 86399 SECOND PRECEDING) AS readings_24h
FROM {good_rain}
WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)
