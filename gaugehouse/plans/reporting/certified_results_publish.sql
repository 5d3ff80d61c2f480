WITH results AS (
    SELECT 'situation_distribution' AS query_name, water_situation AS item,
           station_hours::DECIMAL(38, 2) AS item_value
    FROM {situation_distribution}
    UNION ALL SELECT 'top_provinces_by_rain', * FROM {top_provinces_by_rain}
    UNION ALL SELECT 'completeness_summary', is_complete::VARCHAR, station_hours
    FROM {completeness_summary}
)
SELECT results.*, 'synthetic' AS data_label,
       min(report_hour) AS period_start, max(report_hour) AS period_end
FROM results JOIN {report_rows} ON is_complete OR query_name = 'completeness_summary'
GROUP BY ALL
