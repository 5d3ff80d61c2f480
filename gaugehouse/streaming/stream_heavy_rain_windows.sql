WITH slots AS (
    SELECT station_id, time_bucket(INTERVAL 15 MINUTE, observed_at) AS slot,
           max(rainfall_mm) AS rain
    FROM rainfall_15min JOIN quality_flag USING (quality_code)
    WHERE usable_for_report AND rainfall_mm >= 0
      AND station_id IS NOT NULL AND observed_at IS NOT NULL
    GROUP BY ALL
)
SELECT station_id, date_trunc('hour', slot) - to_hours(age) AS window_start,
       sum(rain)::DECIMAL(18, 2) AS total_mm, count(*)::INT AS slot_count, max(rain) AS peak_mm
FROM slots, range(3) ages(age)
GROUP BY ALL HAVING total_mm >= 35
