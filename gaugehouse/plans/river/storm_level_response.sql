SELECT e.station_id, started_at, ended_at, total_mm,
       arg_max(water_level_m_msl, observed_at) FILTER (observed_at <= started_at) AS level_before,
       max(water_level_m_msl) FILTER (observed_at > started_at) AS crest_level,
       first(observed_at ORDER BY water_level_m_msl DESC, observed_at)
           FILTER (observed_at > started_at) AS crest_at,
       crest_level - level_before AS rise_m
FROM {rain_events} e
LEFT JOIN {good_levels} l ON l.station_id = e.station_id
 AND observed_at BETWEEN started_at - INTERVAL 3 HOUR AND ended_at + INTERVAL 12 HOUR
WHERE total_mm >= 10
GROUP BY 1, 2, 3, 4
