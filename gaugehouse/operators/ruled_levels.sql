-- Good levels with the thresholds of the latest-starting rule in force.
SELECT l.*, r.riverbed_level_m_msl, r.bank_level_m_msl
FROM {good_levels} l
JOIN station_rule r ON r.station_id = l.station_id AND r.effective_from <= l.observed_at
 AND l.observed_at < coalesce(r.effective_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY l.water_level_id ORDER BY r.effective_from DESC) = 1
