WITH report AS {current_report_rows}, episodes AS (
    SELECT station_id, min(report_hour) AS first_hour, max(report_hour) AS last_hour,
           count(*)::INT AS duration_hours, max(water_level_m_msl) AS crest_level,
           first(report_hour ORDER BY water_level_m_msl DESC, report_hour) AS crest_hour
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY report_hour) AS place
          FROM report WHERE water_situation = 'OVER_BANK')
    GROUP BY station_id, report_hour - to_hours(place)
)
SELECT *, (SELECT sum(rainfall_1h_mm)::DECIMAL(18, 2) FROM report r
           WHERE r.station_id = e.station_id AND r.report_hour < e.first_hour
             AND r.report_hour >= e.first_hour - INTERVAL 24 HOUR) AS rain_before_mm
FROM episodes e
