WITH slots AS (
    SELECT *, count(DISTINCT rainfall_id) OVER (PARTITION BY station_id, slot_start) AS ids
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, observed_at) AS slot_start FROM rainfall_15min)
    LEFT JOIN quality_flag USING (quality_code)
    QUALIFY row_number() OVER (PARTITION BY station_id, slot_start
                               ORDER BY received_at DESC NULLS LAST, rainfall_id DESC) = 1
)
SELECT station_id, slot_start, coalesce(ids, 0) AS reading_count,
       CASE WHEN ids IS NULL THEN 'absent' WHEN usable_for_report IS NOT TRUE THEN 'unusable'
            WHEN rainfall_mm IS NULL THEN 'missing' ELSE 'measured' END AS slot_state,
       if(usable_for_report, rainfall_mm, NULL) AS rainfall_mm
FROM (SELECT station_id, unnest(range(TIMESTAMP '2024-02-27', TIMESTAMP '2024-03-12',
                                      INTERVAL 15 MINUTE)) AS slot_start
      FROM station)
LEFT JOIN slots USING (station_id, slot_start)
