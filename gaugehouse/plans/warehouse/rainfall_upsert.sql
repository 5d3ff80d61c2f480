FROM {current_rain}
