WITH rules AS (
    SELECT DISTINCT * FROM station_rule WHERE (effective_to <= effective_from) IS NOT TRUE
), moments AS (
    SELECT DISTINCT station_id, unnest([effective_from, effective_to]) AS moment FROM rules
), counted AS (
    SELECT m.station_id, moment, count(effective_from) AS in_force, least(in_force, 2) AS state
    FROM moments m
    LEFT JOIN rules r ON r.station_id = m.station_id
     AND effective_from <= moment AND moment < coalesce(effective_to, 'infinity')
    WHERE moment IS NOT NULL
    GROUP BY 1, 2
), stretches AS (
    SELECT station_id, moment AS from_time, state,
           lead(moment) OVER (PARTITION BY station_id ORDER BY moment) AS to_time
    FROM (FROM counted
          QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY station_id ORDER BY moment))
)
SELECT s.station_id, from_time, to_time, if(s.state = 0, 'gap', 'overlap') AS fault,
       max(in_force)::INT AS max_rules
FROM stretches s
JOIN counted c ON c.station_id = s.station_id
 AND from_time <= moment AND moment < coalesce(to_time, 'infinity')
WHERE s.state != 1
GROUP BY ALL
