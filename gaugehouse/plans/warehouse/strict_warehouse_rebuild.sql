SELECT table_name, outcome, sum(row_count)::BIGINT AS row_count
FROM (SELECT table_name, unnest([outcome, 'copy']) AS outcome, unnest([1, copies]) AS row_count
      FROM {load_outcomes} WHERE strict)
WHERE row_count > 0
GROUP BY ALL
