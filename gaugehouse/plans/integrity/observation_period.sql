SELECT table_name, min(observed_at) AS min_time, max(observed_at) AS max_time
FROM (VALUES ('rainfall_15min'), ('water_level_hourly')) t(table_name)
LEFT JOIN {all_readings} r USING (table_name)
GROUP BY ALL
