SELECT * EXCLUDE (discharge_cms) FROM {current_situation_publish}
