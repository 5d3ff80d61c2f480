WITH amended AS {rule_history_merge}, after AS (
    WITH station_rule AS (SELECT * EXCLUDE (merge_action) FROM amended) FROM {current_report_rows}
)
SELECT station_id, report_hour,
       CASE WHEN o.water_situation IS NULL THEN 'inserted'
            WHEN n.water_situation IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
       n.rainfall_1h_mm, n.water_level_m_msl, n.channel_capacity_percent, n.water_situation,
       n.is_complete, o.channel_capacity_percent AS old_percent, o.water_situation AS old_situation
FROM {current_report_rows} o FULL JOIN after n USING (station_id, report_hour)
WHERE (o.channel_capacity_percent, o.water_situation)
      IS DISTINCT FROM (n.channel_capacity_percent, n.water_situation)
