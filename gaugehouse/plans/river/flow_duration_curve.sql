SELECT station_id, exceedance_percent,
       flows[(exceedance_percent * len(flows) + 99) // 100] AS discharge_cms,
       len(flows) AS sample_count
FROM (SELECT station_id, list(discharge_cms ORDER BY discharge_cms DESC) AS flows
      FROM {good_levels} WHERE discharge_cms >= 0 GROUP BY ALL),
     unnest([5, 10, 25, 50, 75, 90, 95]) shares(exceedance_percent)
