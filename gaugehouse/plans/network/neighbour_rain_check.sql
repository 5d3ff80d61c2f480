WITH days AS (
    FROM {full_rain_days} JOIN station USING (station_id) WHERE latitude != 0 OR longitude != 0
)
SELECT d.station_id, d.rain_date, d.rain::DECIMAL(18, 2) AS rainfall_mm,
       count(o.rain)::INT AS neighbour_count, avg(o.rain) AS neighbour_mean_mm,
       d.rain = 0 AND count(o.rain) >= 2 AND min(o.rain) >= 5 AS looks_blocked
FROM days d
LEFT JOIN {nearest_stations} n ON n.station_id = d.station_id
LEFT JOIN days o ON o.station_id = n.neighbour_id AND o.rain_date = d.rain_date
GROUP BY d.station_id, d.rain_date, d.rain
