WITH rainfall_15min AS (
    SELECT DISTINCT * FROM main.rainfall_15min
    WHERE received_at <= date_trunc('hour', observed_at) + INTERVAL 80 MINUTE
)
SELECT * EXCLUDE (rain_complete) FROM {hourly_rainfall}
