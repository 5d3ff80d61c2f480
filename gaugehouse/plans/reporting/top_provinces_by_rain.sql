SELECT province_name_th, max(rainfall_1h_mm) AS max_rainfall_1h_mm
FROM {report_rows} WHERE is_complete GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
