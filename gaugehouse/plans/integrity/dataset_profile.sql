WITH report AS {report_rows}
SELECT *, 'synthetic' AS data_label,
       (SELECT min(observed_at) FROM {all_readings}) AS period_start,
       (SELECT max(observed_at) FROM {all_readings}) AS period_end
FROM (
    SELECT 'rainfall_rows' AS metric, count(*) AS metric_value FROM rainfall_15min
    UNION ALL SELECT 'level_rows', count(*) FROM water_level_hourly
    UNION ALL SELECT 'report_rows', count(*) FROM report
    UNION ALL SELECT 'complete_hours', count(*) FILTER (is_complete) FROM report
    UNION ALL SELECT 'incomplete_hours', count(*) FILTER (NOT is_complete) FROM report
    UNION ALL SELECT 'duplicate_keys', count(*) FROM {grain_violations}
    UNION ALL SELECT label, count(water_situation)
    FROM unnest(['NO_DATA', 'DATUM_MISMATCH', 'OVER_BANK', 'HIGH', 'NORMAL', 'LOW', 'CRITICAL_LOW'])
        labels(label)
    LEFT JOIN report ON water_situation = label
    GROUP BY label
)
