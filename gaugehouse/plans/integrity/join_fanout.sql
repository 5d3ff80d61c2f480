WITH rain AS (SELECT station_id, date_trunc('hour', observed_at) AS observed_at FROM rainfall_15min)
SELECT *, row_count / nullif((SELECT count(*) FROM water_level_hourly), 0) AS fanout
FROM (
    SELECT 'report' AS join_method, count(*) AS row_count FROM {report_rows}
    UNION ALL SELECT 'hourly_rain', count(*)
    FROM water_level_hourly SEMI JOIN rain USING (station_id, observed_at)
    UNION ALL SELECT 'raw_rain', count(*)
    FROM water_level_hourly JOIN rain USING (station_id, observed_at)
    UNION ALL SELECT 'station_only', count(*) FROM water_level_hourly JOIN rain USING (station_id)
)
