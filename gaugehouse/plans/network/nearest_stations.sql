WITH located AS (FROM station WHERE latitude != 0 OR longitude != 0), pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2))) AS distance_km
    FROM located a JOIN located b ON a.station_id != b.station_id
)
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id
                           ORDER BY round(distance_km, 9), neighbour_id))::INT
           AS neighbour_rank,
       neighbour_id, distance_km
FROM pairs QUALIFY neighbour_rank <= 3
