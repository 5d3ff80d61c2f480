WITH paused AS (
    SELECT *, date_diff('second',
                        lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at),
                        observed_at) AS pause
    FROM {good_rain} WHERE rainfall_mm > 0
), numbered AS (
    SELECT *, count(*) FILTER (pause > 21600) OVER (PARTITION BY station_id ORDER BY observed_at)
        AS event_no
    FROM paused
)
SELECT station_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS wet_readings, sum(rainfall_mm)::DECIMAL(18, 2) AS total_mm,
       max(rainfall_mm) AS peak_mm,
       first(observed_at ORDER BY rainfall_mm DESC, observed_at) AS peak_at,
       first(pause ORDER BY observed_at) AS pause_seconds
FROM numbered GROUP BY station_id, event_no
