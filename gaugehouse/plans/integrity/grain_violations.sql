SELECT station_code, report_hour, count(*) AS row_count
FROM {report_rows} GROUP BY ALL HAVING row_count > 1
