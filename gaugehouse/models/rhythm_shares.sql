-- The rows that station_regime_clusters groups.
WITH levels AS {good_levels}, moves AS (
    SELECT a.station_id, a.observed_at, sign(a.water_level_m_msl - b.water_level_m_msl) AS direction
    FROM levels a
    JOIN levels b ON b.station_id = a.station_id AND b.observed_at = a.observed_at - INTERVAL 1 HOUR
), pairs AS (
    SELECT a.station_id, k, (a.direction = b.direction)::INT AS agrees
    FROM moves a CROSS JOIN unnest([1, 6, 12, 24]) rhythms(k)
    JOIN moves b ON b.station_id = a.station_id AND b.observed_at = a.observed_at - to_hours(k)
)
SELECT station_id, avg(agrees) FILTER (k = 1) AS agree_1, avg(agrees) FILTER (k = 6) AS agree_6,
       avg(agrees) FILTER (k = 12) AS agree_12, avg(agrees) FILTER (k = 24) AS agree_24
FROM pairs GROUP BY ALL HAVING count(DISTINCT k) = 4
