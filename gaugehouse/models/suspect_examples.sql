-- The rows that suspect_level_model scores.
SELECT DISTINCT water_level_id, station_id, observed_at,
       nullif(quality_code, 'P') = 'S' AS is_suspect
FROM water_level_hourly
WHERE quality_code IN ('V', 'S', 'P') AND observed_at >= '2024-03-08'
  AND station_id IS NOT NULL AND water_level_m_msl IS NOT NULL
