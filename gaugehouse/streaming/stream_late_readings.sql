SELECT DISTINCT rainfall_id, station_id, observed_at, received_at,
       max(observed_at) OVER (PARTITION BY station_id ORDER BY received_at
                              RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS newest_seen,
       date_diff('second', observed_at, newest_seen) AS behind_seconds
FROM rainfall_15min
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND received_at IS NOT NULL
QUALIFY behind_seconds > 1200
