-- Every value of the dumped tables as plain text, with its place and its type.
WITH row_cells AS (
    SELECT 'station' AS table_name, row_number() OVER (ORDER BY station_id) AS row_no,
           [unpack(COLUMNS(*)::VARCHAR)] AS texts, [unpack(alias(COLUMNS(*)))] AS names,
           [unpack(typeof(COLUMNS(*)))] AS types
    FROM station
    UNION ALL
    SELECT 'station_rule', row_number() OVER (ORDER BY station_id, effective_from),
           [unpack(COLUMNS(*)::VARCHAR)], [unpack(alias(COLUMNS(*)))], [unpack(typeof(COLUMNS(*)))]
    FROM station_rule
    UNION ALL
    SELECT 'rainfall_15min', row_number() OVER (ORDER BY rainfall_id),
           [unpack(COLUMNS(*)::VARCHAR)], [unpack(alias(COLUMNS(*)))], [unpack(typeof(COLUMNS(*)))]
    FROM rainfall_15min
    UNION ALL
    SELECT 'water_level_hourly', row_number() OVER (ORDER BY water_level_id),
           [unpack(COLUMNS(*)::VARCHAR)], [unpack(alias(COLUMNS(*)))], [unpack(typeof(COLUMNS(*)))]
    FROM water_level_hourly
)
SELECT table_name, row_no, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name,
       unnest(types) AS column_type, unnest(texts) AS cell
FROM row_cells
