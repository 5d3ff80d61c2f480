-- Each level judged by every rule that has started, in whole millimetres so that nothing rounds.
WITH hours AS (
    SELECT station_id, date_trunc('hour', observed_at) AS observed_at,
           sum(rainfall_mm) FILTER (usable_for_report) AS rainfall_1h_mm,
           count(*) AS reading_count,
           count(rainfall_mm) FILTER (usable_for_report) AS usable_count
    FROM rainfall_15min JOIN quality_flag USING (quality_code)
    GROUP BY ALL
), sites AS (
    SELECT * RENAME (vertical_datum AS station_datum)
    FROM station NATURAL JOIN agency NATURAL JOIN basin NATURAL JOIN province
    NATURAL JOIN station_rule
), measured AS (
    SELECT *,
           ((water_level_m_msl - riverbed_level_m_msl) * 1000)::BIGINT
               * sign(bank_level_m_msl - riverbed_level_m_msl) AS depth_mm,
           nullif(abs((bank_level_m_msl - riverbed_level_m_msl) * 1000)::BIGINT, 0) AS span_mm
    FROM water_level_hourly
    JOIN quality_flag USING (quality_code)
    LEFT JOIN hours USING (station_id, observed_at)
    JOIN sites USING (station_id)
    WHERE effective_from <= observed_at
)
SELECT *, observed_at AS report_hour,
       TRY_CAST(sign(depth_mm) * ((20000 * abs(depth_mm) + span_mm) // (2 * span_mm)) * 0.01
                AS DECIMAL(8, 2)) AS channel_capacity_percent,
       CASE WHEN NOT usable_for_report THEN 'NO_DATA'
            WHEN vertical_datum != station_datum THEN 'DATUM_MISMATCH'
            WHEN water_level_m_msl > bank_level_m_msl THEN 'OVER_BANK'
            WHEN 100 * depth_mm > 70 * span_mm THEN 'HIGH'
            WHEN 100 * depth_mm > 30 * span_mm THEN 'NORMAL'
            WHEN 100 * depth_mm > 10 * span_mm THEN 'LOW'
            ELSE 'CRITICAL_LOW' END AS water_situation,
       (reading_count = 4 AND usable_count = 4 AND usable_for_report
        AND vertical_datum = station_datum) IS TRUE AS is_complete
FROM measured
