WITH depths AS (
    SELECT *, water_level_m_msl - riverbed_level_m_msl AS depth_m FROM {ruled_levels}
    WHERE depth_m > 0
), gauged AS (
    SELECT station_id, min(depth_m) AS shallowest, max(depth_m) AS deepest
    FROM depths WHERE discharge_cms > 0 GROUP BY ALL
)
SELECT station_id, observed_at, water_level_id, depth_m,
       exp(log_scale + exponent * ln(depth_m)) AS estimated_cms,
       depth_m NOT BETWEEN shallowest AND deepest AS is_extrapolated
FROM depths JOIN gauged USING (station_id) JOIN {rating_curve_fit} curves USING (station_id)
WHERE coalesce(discharge_cms, -1) < 0 AND r_squared >= 0.9
