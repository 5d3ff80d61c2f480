-- The report over current readings, with one row per station and hour.
WITH settled_rain AS {current_rain}, settled_levels AS {current_levels}
SELECT * FROM (
    WITH rainfall_15min AS (FROM settled_rain), water_level_hourly AS (FROM settled_levels)
    FROM {report_rows})
WHERE report_hour = date_trunc('hour', report_hour)
QUALIFY row_number() OVER (PARTITION BY station_id, report_hour ORDER BY effective_from DESC) = 1
