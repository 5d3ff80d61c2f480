SELECT check_name, key_text, station_id, count(*) AS row_count
FROM (
    SELECT 'bed_below_bank' AS check_name, key_text, station_id
    FROM {keyed_rules} WHERE riverbed_level_m_msl >= bank_level_m_msl
    UNION ALL SELECT 'period_not_empty', key_text, station_id
    FROM {keyed_rules} WHERE effective_to <= effective_from
    UNION ALL SELECT 'rain_not_negative', rainfall_id::VARCHAR, station_id
    FROM rainfall_15min WHERE rainfall_mm < 0
)
GROUP BY ALL
