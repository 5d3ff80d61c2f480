WITH rainfall_15min AS (
    FROM main.rainfall_15min WHERE received_at <= date_trunc('hour', observed_at) + INTERVAL 80 MINUTE
), water_level_hourly AS (
    FROM main.water_level_hourly WHERE received_at <= observed_at + INTERVAL 80 MINUTE
)
FROM {current_situation_publish}
