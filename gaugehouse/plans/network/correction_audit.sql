SELECT table_name, reading_id, station_id, observed_at, row_number() OVER w AS version_no,
       lag(reading_id) OVER w AS replaced_id,
       lag(quality_code) OVER w AS old_quality, quality_code AS new_quality,
       reading_value - lag(reading_value) OVER w AS value_change,
       date_diff('second', lag(received_at) OVER w, received_at) AS delay_seconds
FROM (SELECT DISTINCT * FROM {all_readings})
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
WINDOW w AS (PARTITION BY table_name, station_id, observed_at
             ORDER BY received_at NULLS FIRST, reading_id)
QUALIFY version_no > 1
