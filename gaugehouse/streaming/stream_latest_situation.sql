WITH newest AS (
    FROM water_level_hourly
    JOIN quality_flag USING (quality_code) JOIN station USING (station_id, vertical_datum)
    WHERE usable_for_report AND observed_at IS NOT NULL AND water_level_m_msl IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id
        ORDER BY observed_at DESC, received_at DESC NULLS LAST, water_level_id DESC) = 1
), ruled AS (
    SELECT n.*, effective_from, bank_level_m_msl - water_level_m_msl AS freeboard_m,
           nullif(bank_level_m_msl - riverbed_level_m_msl, 0) AS span,
           100 * (water_level_m_msl - riverbed_level_m_msl) * sign(span) AS depth
    FROM newest n
    LEFT JOIN station_rule r ON r.station_id = n.station_id
     AND effective_from <= observed_at AND observed_at < coalesce(effective_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY n.station_id ORDER BY effective_from DESC) = 1
)
SELECT station_id, water_level_id, observed_at, water_level_m_msl, freeboard_m,
       CASE WHEN effective_from IS NULL THEN NULL
            WHEN freeboard_m < 0 THEN 'OVER_BANK'
            WHEN depth > 70 * abs(span) THEN 'HIGH'
            WHEN depth > 30 * abs(span) THEN 'NORMAL'
            WHEN depth > 10 * abs(span) THEN 'LOW'
            ELSE 'CRITICAL_LOW' END AS water_situation
FROM ruled
