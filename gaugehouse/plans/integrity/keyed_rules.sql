-- The rules with their primary key as text.
SELECT *, station_id || '|' || strftime(effective_from, '%Y-%m-%dT%H:%M:%S') AS key_text
FROM station_rule
