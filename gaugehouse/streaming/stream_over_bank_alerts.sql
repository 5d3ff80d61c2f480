SELECT station_id, observed_at,
       if(water_level_m_msl > bank_level_m_msl, 'raised', 'cleared') AS alert_kind,
       water_level_m_msl, bank_level_m_msl
FROM {ruled_levels}
WHERE water_level_m_msl > bank_level_m_msl OR bank_level_m_msl - water_level_m_msl >= 0.2
QUALIFY alert_kind != lag(alert_kind, 1, 'cleared')
    OVER (PARTITION BY station_id ORDER BY observed_at)
