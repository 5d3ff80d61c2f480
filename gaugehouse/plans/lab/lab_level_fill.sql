WITH grid AS (
    SELECT *, TIMESTAMP '2026-07-21' + to_hours(h) AS observed_at,
           row_number() OVER (ORDER BY h, s) - 1 AS n
    FROM (SELECT row_number() OVER () AS s FROM station), range(336) t(h)
), flagged AS (
    SELECT *, CASE 0 WHEN n % 1301 THEN 'M' WHEN n % 503 THEN 'S' WHEN n % 19 THEN 'P'
                     ELSE 'V' END AS quality_code
    FROM grid
)
SELECT n + 1 AS reading_no, s AS station_no, observed_at,
       if(quality_code = 'M', NULL, 6.5 + 0.1 * (s % 20) + 0.035 * (h % 48))::DECIMAL(7, 3)
           AS water_level_m_msl,
       if(quality_code = 'M', NULL, 20 + 0.1 * ((13 * s + n) % 2500))::DECIMAL(10, 2)
           AS discharge_cms,
       if(n % 4093 = 0, 'GAUGE0', 'VD1968') AS vertical_datum,
       quality_code, observed_at + to_minutes(4 + n % 12) AS received_at
FROM flagged
