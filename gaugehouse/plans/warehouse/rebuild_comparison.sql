WITH rebuilt AS (
    WITH station_rule AS (SELECT DISTINCT * FROM main.station_rule),
         rainfall_15min AS (SELECT DISTINCT * FROM main.rainfall_15min),
         water_level_hourly AS (SELECT DISTINCT * FROM main.water_level_hourly)
    FROM {compared_figures}
)
SELECT metric, given.metric_value AS before_value, rebuilt.metric_value AS after_value,
       before_value = after_value AS unchanged
FROM {compared_figures} given JOIN rebuilt USING (metric)
