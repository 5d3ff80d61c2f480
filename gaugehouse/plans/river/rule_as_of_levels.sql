SELECT water_level_id, l.station_id, observed_at,
       (count(effective_from) OVER (PARTITION BY water_level_id))::INT AS started_rules,
       effective_from, rule_version,
       if(effective_from IS NULL, NULL, (effective_to <= observed_at) IS TRUE) AS rule_expired,
       bank_level_m_msl - water_level_m_msl AS freeboard_m
FROM (SELECT DISTINCT * FROM water_level_hourly) l
LEFT JOIN (SELECT DISTINCT * FROM station_rule) r
  ON r.station_id = l.station_id AND effective_from <= observed_at
QUALIFY row_number() OVER (PARTITION BY water_level_id ORDER BY effective_from DESC) = 1
