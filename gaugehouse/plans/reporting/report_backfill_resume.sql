SELECT report_hour::DATE AS report_date, count(*) AS report_rows,
       count(DISTINCT station_code) AS station_count,
       count(*) FILTER (is_complete) AS complete_rows,
       count(*) FILTER (water_situation = 'OVER_BANK') AS over_bank_rows,
       sum(rainfall_1h_mm) AS rainfall_total_mm
FROM {report_rows} GROUP BY ALL
