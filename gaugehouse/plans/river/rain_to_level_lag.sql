WITH levels AS {good_levels}, rises AS (
    SELECT a.station_id, (a.water_level_m_msl - b.water_level_m_msl) AS rise,
           lag_hours::INT AS lag_hours, a.observed_at - to_hours(lag_hours) AS report_hour
    FROM levels a
    JOIN levels b ON b.station_id = a.station_id AND b.observed_at = a.observed_at - INTERVAL 1 HOUR
    CROSS JOIN range(13) lags(lag_hours)
)
SELECT station_id, lag_hours, count(*) AS pair_count,
       if(count(DISTINCT rain) > 1 AND count(DISTINCT rise) > 1, corr(rain, rise), NULL)
           AS correlation
FROM {full_rain_hours} JOIN rises USING (station_id, report_hour)
GROUP BY ALL HAVING pair_count >= 24
