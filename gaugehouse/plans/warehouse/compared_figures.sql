SELECT metric, metric_value FROM {dataset_profile} WHERE metric = lower(metric)
UNION ALL SELECT 'station_rows', count(*) FROM station
UNION ALL SELECT 'rule_rows', count(*) FROM station_rule
UNION ALL SELECT 'labels_seen', count(DISTINCT water_situation) FROM {report_rows}
