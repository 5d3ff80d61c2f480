SELECT table_name, station_code, station_id, observed_at,
       count(*) AS row_count, count(DISTINCT id) AS id_count
FROM (
    SELECT 'station' AS table_name, station_code, station_id AS id FROM station
    UNION ALL BY NAME
    SELECT table_name, station_id, observed_at, reading_id AS id FROM {all_readings}
)
GROUP BY ALL HAVING count(*) > 1
