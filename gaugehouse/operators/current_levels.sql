-- The last delivery of each water level.
SELECT * FROM water_level_hourly
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, observed_at
    ORDER BY received_at DESC NULLS LAST, water_level_id DESC) = 1
