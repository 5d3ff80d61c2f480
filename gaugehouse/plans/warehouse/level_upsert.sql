WITH early AS (
    WITH water_level_hourly AS (
        FROM main.water_level_hourly WHERE (received_at >= '2024-03-08') IS NOT TRUE
    )
    FROM {current_levels}
)
SELECT l.*,
       CASE WHEN e.water_level_id IS NULL THEN 'inserted'
            WHEN e.water_level_id = l.water_level_id THEN 'kept' ELSE 'updated' END AS merge_action,
       if(merge_action = 'updated', e.water_level_m_msl, NULL) AS previous_level
FROM {current_levels} l LEFT JOIN early e USING (station_id, observed_at)
