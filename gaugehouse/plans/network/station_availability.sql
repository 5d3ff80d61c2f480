WITH slots AS (
    SELECT station_id, agency_code, max(received_at) AS last_received_at,
           count(DISTINCT time_bucket(INTERVAL 15 MINUTE, observed_at))
               FILTER (counts AND table_name = 'rainfall_15min') AS rain,
           count(DISTINCT date_trunc('hour', observed_at))
               FILTER (counts AND table_name = 'water_level_hourly') AS levels
    FROM station
    LEFT JOIN (SELECT *, usable_for_report AND reading_value IS NOT NULL
                         AND observed_at >= '2024-02-27' AND observed_at < '2024-03-12' AS counts
               FROM {all_readings} LEFT JOIN quality_flag USING (quality_code)) USING (station_id)
    GROUP BY ALL
)
SELECT station_id, agency_code, rain::INT AS rain_slots, levels::INT AS level_slots,
       (0.01 * ((20000 * rain + 1344) // 2688))::DECIMAL(5, 2) AS rain_percent,
       (0.01 * ((20000 * levels + 336) // 672))::DECIMAL(5, 2) AS level_percent, last_received_at
FROM slots
