-- The rows that over_bank_risk scores.
SELECT a.station_id, a.observed_at AS issued_at,
       count(*) FILTER (b.water_level_m_msl > a.bank_level_m_msl) >= 2 AS flooded
FROM {ruled_levels} a
JOIN {good_levels} b ON b.station_id = a.station_id
 AND b.observed_at > a.observed_at AND b.observed_at <= a.observed_at + INTERVAL 6 HOUR
WHERE a.observed_at >= '2024-03-08' AND a.water_level_m_msl <= a.bank_level_m_msl
GROUP BY ALL HAVING count(*) = 6
