WITH messages AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY station_id ORDER BY received_at)
                            + INTERVAL 90 MINUTE AS after_silence
    FROM {all_readings} WHERE station_id IS NOT NULL AND received_at IS NOT NULL
)
SELECT station_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) FILTER (table_name = 'rainfall_15min') AS rain_messages,
       count(*) FILTER (table_name = 'water_level_hourly') AS level_messages
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY station_id ORDER BY received_at)
          AS session_no
      FROM messages)
GROUP BY station_id, session_no
