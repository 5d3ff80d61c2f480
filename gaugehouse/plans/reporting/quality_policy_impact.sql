WITH strict AS (
    WITH quality_flag AS (
        SELECT * REPLACE (usable_for_report AND quality_code != 'P' AS usable_for_report)
        FROM main.quality_flag
    )
    SELECT DISTINCT * FROM {report_rows}
)
SELECT g.water_situation AS given_situation, s.water_situation AS strict_situation,
       g.is_complete AS given_complete, s.is_complete AS strict_complete,
       count(*) AS station_hours,
       sum(g.rainfall_1h_mm) AS given_rain_mm, sum(s.rainfall_1h_mm) AS strict_rain_mm
FROM {report_rows} g JOIN strict s USING (water_level_id, effective_from)
GROUP BY ALL
