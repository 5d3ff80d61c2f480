-- The rows that level_forecast scores.
WITH levels AS {good_levels}
SELECT a.station_id, a.observed_at AS issued_at, a.water_level_m_msl AS current_level,
       b.water_level_m_msl AS actual_level
FROM levels a
JOIN levels b ON b.station_id = a.station_id AND b.observed_at = a.observed_at + INTERVAL 3 HOUR
WHERE a.observed_at >= '2024-03-08'
