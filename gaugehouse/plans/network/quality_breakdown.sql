SELECT table_name, agency_code, quality_code, usable_for_report, count(*) AS row_count,
       count(*) FILTER (reading_value IS NULL) AS null_values,
       count(*) FILTER (reading_value = 0) AS zero_values,
       count(reading_value) FILTER (usable_for_report) AS reportable_values
FROM {all_readings} LEFT JOIN station USING (station_id) LEFT JOIN quality_flag USING (quality_code)
GROUP BY ALL
