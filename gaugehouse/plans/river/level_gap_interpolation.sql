WITH levels AS (
    SELECT station_id, observed_at, (water_level_m_msl * 1000)::BIGINT AS mm FROM {good_levels}
), hours AS (
    SELECT station_id,
           unnest(generate_series(min(observed_at), max(observed_at), INTERVAL 1 HOUR))
               AS report_hour
    FROM levels GROUP BY 1
), spans AS (
    SELECT h.*, b.mm, date_diff('hour', b.observed_at, a.observed_at) AS apart,
           b.mm * date_diff('hour', report_hour, a.observed_at)
               + a.mm * date_diff('hour', b.observed_at, report_hour) AS weighted
    FROM hours h
    ASOF JOIN levels b ON b.station_id = h.station_id AND b.observed_at <= report_hour
    ASOF JOIN levels a ON a.station_id = h.station_id AND a.observed_at >= report_hour
)
SELECT station_id, report_hour,
       (0.001 * CASE WHEN apart = 0 THEN mm
                     WHEN apart <= 6
                         THEN sign(weighted) * ((2 * abs(weighted) + apart) // (2 * apart))
                END)::DECIMAL(7, 3) AS level_m,
       CASE WHEN apart = 0 THEN 'measured' WHEN apart <= 6 THEN 'interpolated' ELSE 'gap' END
           AS origin
FROM spans
