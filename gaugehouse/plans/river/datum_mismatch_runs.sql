SELECT station_id, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       count(*) AS reading_count, l.vertical_datum AS reported_datum,
       s.vertical_datum AS station_datum
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY observed_at)
              - row_number() OVER (PARTITION BY station_id, vertical_datum
                                   ORDER BY observed_at) AS run
      FROM {current_levels} WHERE vertical_datum IS NOT NULL) l
JOIN station s USING (station_id)
WHERE l.vertical_datum != s.vertical_datum
GROUP BY station_id, run, reported_datum, station_datum
