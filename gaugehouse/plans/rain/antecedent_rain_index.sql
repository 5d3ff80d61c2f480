WITH RECURSIVE hours AS MATERIALIZED (
    SELECT station_id, date_trunc('hour', observed_at) AS report_hour,
           sum(rainfall_mm)::DECIMAL(18, 2) AS rain
    FROM {good_rain} GROUP BY ALL
), walk(station_id, report_hour, rainfall_1h_mm, wetness_mm, last_hour) AS (
    SELECT station_id, min(report_hour), arg_min(rain, report_hour),
           least(arg_min(rain, report_hour)::DOUBLE, 100), max(report_hour)
    FROM hours GROUP BY 1
    UNION ALL
    SELECT w.station_id, w.report_hour + INTERVAL 1 HOUR, rain,
           least(wetness_mm * 0.98 + coalesce(rain, 0), 100), last_hour
    FROM walk w
    LEFT JOIN hours h
      ON h.station_id = w.station_id AND h.report_hour = w.report_hour + INTERVAL 1 HOUR
    WHERE w.report_hour < last_hour
)
SELECT * EXCLUDE (last_hour) FROM walk
