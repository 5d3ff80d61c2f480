WITH outcomes AS (FROM {load_outcomes} WHERE NOT strict),
loaded AS (FROM outcomes WHERE outcome = 'loaded')
SELECT table_name AS object_name, count(*) FILTER (outcome = 'loaded') AS rows_loaded,
       (coalesce(sum(copies), 0) + count(*) FILTER (outcome != 'loaded'))::BIGINT AS rows_rejected
FROM unnest(['agency', 'basin', 'province', 'quality_flag', 'station', 'station_rule',
             'rainfall_15min', 'water_level_hourly']) names(table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'vw_hourly_situation', count(*), 0
FROM (
    WITH station AS (
        FROM main.station SEMI JOIN (FROM loaded WHERE table_name = 'station') USING (station_id)
    ), station_rule AS (
        SELECT DISTINCT * FROM main.station_rule SEMI JOIN loaded USING (station_id, effective_from)
    ), rainfall_15min AS (
        SELECT DISTINCT * FROM main.rainfall_15min
        WHERE rainfall_id IN (SELECT id FROM loaded WHERE table_name = 'rainfall_15min')
    ), water_level_hourly AS (
        SELECT DISTINCT * FROM main.water_level_hourly
        WHERE water_level_id IN (SELECT id FROM loaded WHERE table_name = 'water_level_hourly')
    )
    FROM {report_rows}
)
