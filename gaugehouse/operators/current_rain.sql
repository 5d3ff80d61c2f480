-- The last delivery of each rain reading.
SELECT * FROM rainfall_15min
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, observed_at ORDER BY received_at DESC NULLS LAST, rainfall_id DESC) = 1
