SELECT station_id, count(*) AS point_count, regr_intercept(y, x) AS log_scale,
       regr_slope(y, x) AS exponent, if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT station_id, ln(water_level_m_msl - riverbed_level_m_msl) AS x, ln(discharge_cms) AS y
      FROM {ruled_levels} WHERE water_level_m_msl > riverbed_level_m_msl AND discharge_cms > 0)
GROUP BY station_id HAVING point_count >= 24 AND count(DISTINCT x) > 1
