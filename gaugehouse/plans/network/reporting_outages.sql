WITH slots AS (
    SELECT DISTINCT table_name, station_id, if(table_name = 'rainfall_15min', 15, 60) AS step,
           time_bucket(to_minutes(step), observed_at) AS slot
    FROM {all_readings} WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
)
SELECT table_name, station_id, slot + to_minutes(step) AS gap_start,
       lead(slot) OVER (PARTITION BY table_name, station_id ORDER BY slot) AS gap_end,
       date_diff('minute', gap_start, gap_end) // step AS missing_slots
FROM slots QUALIFY missing_slots > 0
