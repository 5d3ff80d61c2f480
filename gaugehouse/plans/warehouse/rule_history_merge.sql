WITH winners AS (
    FROM rule_change SEMI JOIN station USING (station_id)
    WHERE effective_from IS NOT NULL AND (withdrawn OR riverbed_level_m_msl < bank_level_m_msl)
    QUALIFY row_number() OVER (PARTITION BY station_id, effective_from
                               ORDER BY received_at DESC NULLS LAST, change_id DESC) = 1
), merged AS (
    SELECT *, 'kept' AS merge_action
    FROM station_rule ANTI JOIN winners USING (station_id, effective_from)
    UNION
    SELECT station_id, effective_from, NULL, w.riverbed_level_m_msl, w.bank_level_m_msl,
           w.rule_version, if(r.station_id IS NULL, 'inserted', 'updated')
    FROM winners w LEFT JOIN station_rule r USING (station_id, effective_from)
    WHERE withdrawn IS NOT TRUE
)
SELECT * REPLACE (
    if(station_id IN (SELECT station_id FROM winners),
       lead(effective_from) OVER (PARTITION BY station_id ORDER BY effective_from),
       effective_to) AS effective_to)
FROM merged
