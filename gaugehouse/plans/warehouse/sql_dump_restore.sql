SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       sum(CASE column_type WHEN 'VARCHAR' THEN length(cell)
                            WHEN 'TIMESTAMP' THEN epoch(cell::TIMESTAMP)::BIGINT
                            ELSE cell::DECIMAL(38, 6) END) AS control_total
FROM {dumped_cells} GROUP BY ALL
