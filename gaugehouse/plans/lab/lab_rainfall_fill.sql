WITH grid AS (
    SELECT *, row_number() OVER (ORDER BY observed_at, s) - 1 AS n
    FROM (SELECT row_number() OVER () AS s FROM station),
         range(TIMESTAMP '2026-07-21', TIMESTAMP '2026-08-04', INTERVAL 15 MINUTE) t(observed_at)
), flagged AS (
    SELECT *, CASE 0 WHEN n % 997 THEN 'M' WHEN n % 389 THEN 'S' WHEN n % 17 THEN 'P'
                     ELSE 'V' END AS quality_code
    FROM grid
)
SELECT n + 1 AS reading_no, s AS station_no, observed_at,
       if(quality_code = 'M', NULL, if(n % 29 < 4, 0.1 * ((7 * s + n) % 180), 0))::DECIMAL(8, 2)
           AS rainfall_mm,
       quality_code, observed_at + to_minutes(2 + n % 8) AS received_at
FROM flagged
