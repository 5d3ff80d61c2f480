SELECT water_situation, count(*) AS station_hours FROM {report_rows} WHERE is_complete GROUP BY ALL
