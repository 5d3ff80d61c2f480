WITH report AS {current_report_rows}
SELECT a.basin_code, a.water_situation AS from_situation, b.water_situation AS to_situation,
       count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.basin_code, a.water_situation) AS pair_share
FROM report a
JOIN report b ON b.station_id = a.station_id AND b.report_hour = a.report_hour + INTERVAL 1 HOUR
GROUP BY 1, 2, 3
