SELECT is_complete, count(*) AS station_hours FROM {report_rows} GROUP BY ALL
