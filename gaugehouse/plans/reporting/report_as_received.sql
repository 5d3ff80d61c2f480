WITH live AS (
    WITH rainfall_15min AS (
        FROM main.rainfall_15min
        WHERE received_at <= date_trunc('hour', observed_at) + INTERVAL 80 MINUTE
    ), water_level_hourly AS (
        FROM main.water_level_hourly
        WHERE received_at <= date_trunc('hour', observed_at) + INTERVAL 80 MINUTE
    )
    FROM {current_report_rows}
)
SELECT report_hour::DATE AS report_date,
       coalesce(l.water_situation, 'ABSENT') AS live_situation,
       coalesce(f.water_situation, 'ABSENT') AS final_situation,
       count(*) AS station_hours,
       count(*) FILTER (l.is_complete) AS live_complete,
       count(*) FILTER (f.is_complete) AS final_complete
FROM live l FULL JOIN {current_report_rows} f USING (station_id, report_hour)
GROUP BY ALL
