WITH before AS (
    WITH rainfall_15min AS (
        FROM main.rainfall_15min WHERE (received_at >= '2024-03-08') IS NOT TRUE
    ), water_level_hourly AS (
        FROM main.water_level_hourly WHERE (received_at >= '2024-03-08') IS NOT TRUE
    )
    FROM {current_report_rows}
)
SELECT station_id, report_hour,
       CASE WHEN o.water_situation IS NULL THEN 'inserted'
            WHEN n.water_situation IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
       n.rainfall_1h_mm, n.water_level_m_msl, n.discharge_cms, n.water_situation, n.is_complete,
       o.water_situation AS old_situation
FROM before o FULL JOIN {current_report_rows} n USING (station_id, report_hour)
WHERE (o.rainfall_1h_mm, o.water_level_m_msl, o.discharge_cms, o.water_situation, o.is_complete)
      IS DISTINCT FROM
      (n.rainfall_1h_mm, n.water_level_m_msl, n.discharge_cms, n.water_situation, n.is_complete)
