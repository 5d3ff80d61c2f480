WITH lab_sites AS (
    SELECT *, station_no AS station_id, NULL::TIMESTAMP AS effective_to FROM {lab_station_fill}
), lab_rain AS (
    SELECT *, station_no AS station_id FROM {lab_rainfall_fill}
), lab_levels AS (
    SELECT *, station_no AS station_id FROM {lab_level_fill}
)
SELECT water_situation, is_complete, count(*) AS station_hours,
       sum(rainfall_1h_mm) AS rainfall_total_mm, sum(channel_capacity_percent) AS capacity_total
FROM (
    WITH station AS (FROM lab_sites), station_rule AS (SELECT station_id FROM lab_sites),
         rainfall_15min AS (FROM lab_rain), water_level_hourly AS (FROM lab_levels)
    FROM {report_rows}
)
GROUP BY ALL
