SELECT report_hour, station_code, basin_name_th, rainfall_1h_mm, channel_capacity_percent,
       water_situation, 'synthetic' AS data_label,
       min(report_hour) OVER () AS period_start, max(report_hour) OVER () AS period_end
FROM {report_rows}
WHERE is_complete AND report_hour >= '2024-03-08 06:00:00' AND report_hour < '2024-03-10 06:00:00'
