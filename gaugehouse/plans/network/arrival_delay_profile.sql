WITH delays AS (
    SELECT DISTINCT *, date_diff('second', observed_at, received_at) AS delay
    FROM {all_readings} JOIN station USING (station_id) JOIN agency USING (agency_code)
    WHERE delay IS NOT NULL
)
SELECT table_name, agency_code, observed_at::DATE AS observed_date, count(*) AS reading_count,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds,
       max(delay) AS max_seconds,
       count(*) FILTER (delay > 1200) AS late_count, count(*) FILTER (delay < 0) AS early_count
FROM delays GROUP BY 1, 2, 3
