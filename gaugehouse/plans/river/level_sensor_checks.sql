WITH levels AS (
    SELECT *, water_level_m_msl AS m,
           observed_at - to_hours(row_number() OVER (
               PARTITION BY station_id, water_level_m_msl ORDER BY observed_at)) AS run
    FROM {good_levels}
)
SELECT l.station_id, l.observed_at, l.water_level_id, l.water_level_m_msl,
       CASE WHEN l.m - b.m > 0.5 AND l.m - a.m > 0.5 OR b.m - l.m > 0.5 AND a.m - l.m > 0.5
                THEN 'spike'
            WHEN count(*) OVER (PARTITION BY l.station_id, l.m, l.run) >= 6 THEN 'stuck'
       END AS finding
FROM levels l
LEFT JOIN levels b
  ON b.station_id = l.station_id AND b.observed_at = l.observed_at - INTERVAL 1 HOUR
LEFT JOIN levels a
  ON a.station_id = l.station_id AND a.observed_at = l.observed_at + INTERVAL 1 HOUR
QUALIFY finding IS NOT NULL
