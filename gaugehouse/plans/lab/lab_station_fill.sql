WITH codes AS (
    SELECT (SELECT list(basin_code ORDER BY basin_code) FROM basin) AS basins,
           (SELECT list(province_code ORDER BY province_code) FROM province) AS provinces,
           (SELECT list(agency_code ORDER BY agency_code) FROM agency) AS agencies
)
SELECT s AS station_no, printf('ST%03d', s) AS station_code,
       basins[(s - 1) % len(basins) + 1] AS basin_code,
       provinces[(s - 1) % len(provinces) + 1] AS province_code,
       agencies[(s - 1) % len(agencies) + 1] AS agency_code,
       (6 + 0.01 * (83 * s % 1400))::DECIMAL(9, 6) AS latitude,
       (98 + 0.01 * (47 * s % 700))::DECIMAL(9, 6) AS longitude,
       'VD1968' AS vertical_datum, TIMESTAMP '2026-01-01' AS effective_from,
       (4 + 0.1 * (s % 20))::DECIMAL(7, 3) AS riverbed_level_m_msl,
       (riverbed_level_m_msl + 4)::DECIMAL(7, 3) AS bank_level_m_msl
FROM (SELECT row_number() OVER () AS s FROM station), codes
