SELECT CASE grouping(basin_name_th, province_name_th, agency_name_th)
           WHEN 1 THEN 'basin_province' WHEN 3 THEN 'basin' WHEN 5 THEN 'province'
           WHEN 6 THEN 'agency' ELSE 'network' END AS breakdown,
       report_hour::DATE AS report_date, basin_name_th, province_name_th, agency_name_th,
       count(*) AS station_hours, count(DISTINCT station_code) AS station_count,
       count(*) FILTER (is_complete) AS complete_hours,
       count(DISTINCT station_code) FILTER (is_complete AND water_situation = 'OVER_BANK')
           AS over_bank_stations,
       max(rainfall_1h_mm) FILTER (is_complete) AS max_rainfall_1h_mm
FROM {report_rows}
GROUP BY report_date, GROUPING SETS (
    (basin_name_th, province_name_th), (basin_name_th), (province_name_th), (agency_name_th), ())
