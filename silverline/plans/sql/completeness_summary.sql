-- Cell completeness per raw table and overall (datasource NULL).
WITH report AS (
WITH counts AS (
  SELECT 'departments' AS datasource, "column", null_count, rows AS count FROM (
    UNPIVOT (
      SELECT count(*) AS rows,
             count_if(COLUMNS(*)::VARCHAR IS NULL OR trim(COLUMNS(*)::VARCHAR, ' ') = ''
                      OR lower(COLUMNS(*)::VARCHAR) = 'nan'
                      OR COLUMNS(*)::VARCHAR IN ('null', 'NULL', 'None', 'N/A', 'n/a', '[]', '{}', 'undefined', 'UNDEFINED'))
      FROM departments
    ) ON COLUMNS(* EXCLUDE rows) INTO NAME "column" VALUE null_count
  )
  UNION ALL
  SELECT 'employees' AS datasource, "column", null_count, rows AS count FROM (
    UNPIVOT (
      SELECT count(*) AS rows,
             count_if(COLUMNS(*)::VARCHAR IS NULL OR trim(COLUMNS(*)::VARCHAR, ' ') = ''
                      OR lower(COLUMNS(*)::VARCHAR) = 'nan'
                      OR COLUMNS(*)::VARCHAR IN ('null', 'NULL', 'None', 'N/A', 'n/a', '[]', '{}', 'undefined', 'UNDEFINED'))
      FROM employees
    ) ON COLUMNS(* EXCLUDE rows) INTO NAME "column" VALUE null_count
  )
  UNION ALL
  SELECT 'accounts' AS datasource, "column", null_count, rows AS count FROM (
    UNPIVOT (
      SELECT count(*) AS rows,
             count_if(COLUMNS(*)::VARCHAR IS NULL OR trim(COLUMNS(*)::VARCHAR, ' ') = ''
                      OR lower(COLUMNS(*)::VARCHAR) = 'nan'
                      OR COLUMNS(*)::VARCHAR IN ('null', 'NULL', 'None', 'N/A', 'n/a', '[]', '{}', 'undefined', 'UNDEFINED'))
      FROM accounts
    ) ON COLUMNS(* EXCLUDE rows) INTO NAME "column" VALUE null_count
  )
  UNION ALL
  SELECT 'projects' AS datasource, "column", null_count, rows AS count FROM (
    UNPIVOT (
      SELECT count(*) AS rows,
             count_if(COLUMNS(*)::VARCHAR IS NULL OR trim(COLUMNS(*)::VARCHAR, ' ') = ''
                      OR lower(COLUMNS(*)::VARCHAR) = 'nan'
                      OR COLUMNS(*)::VARCHAR IN ('null', 'NULL', 'None', 'N/A', 'n/a', '[]', '{}', 'undefined', 'UNDEFINED'))
      FROM projects
    ) ON COLUMNS(* EXCLUDE rows) INTO NAME "column" VALUE null_count
  )
  UNION ALL
  SELECT 'tasks' AS datasource, "column", null_count, rows AS count FROM (
    UNPIVOT (
      SELECT count(*) AS rows,
             count_if(COLUMNS(*)::VARCHAR IS NULL OR trim(COLUMNS(*)::VARCHAR, ' ') = ''
                      OR lower(COLUMNS(*)::VARCHAR) = 'nan'
                      OR COLUMNS(*)::VARCHAR IN ('null', 'NULL', 'None', 'N/A', 'n/a', '[]', '{}', 'undefined', 'UNDEFINED'))
      FROM tasks
    ) ON COLUMNS(* EXCLUDE rows) INTO NAME "column" VALUE null_count
  )
  UNION ALL
  SELECT 'salary_history' AS datasource, "column", null_count, rows AS count FROM (
    UNPIVOT (
      SELECT count(*) AS rows,
             count_if(COLUMNS(*)::VARCHAR IS NULL OR trim(COLUMNS(*)::VARCHAR, ' ') = ''
                      OR lower(COLUMNS(*)::VARCHAR) = 'nan'
                      OR COLUMNS(*)::VARCHAR IN ('null', 'NULL', 'None', 'N/A', 'n/a', '[]', '{}', 'undefined', 'UNDEFINED'))
      FROM salary_history
    ) ON COLUMNS(* EXCLUDE rows) INTO NAME "column" VALUE null_count
  )
),
scaled AS (
  SELECT *, (null_count * 10000) // nullif(count, 0) AS q, (null_count * 10000) % nullif(count, 0) AS r FROM counts
)
SELECT datasource, "column", null_count::BIGINT AS null_count, count::BIGINT AS count,
       CASE WHEN count = 0 THEN 0.0
            ELSE (q + CASE WHEN 2 * r > count OR (2 * r = count AND q % 2 = 1) THEN 1 ELSE 0 END) / 100.0
       END::DOUBLE AS null_percentage,
       CASE WHEN count = 0 THEN 'Green'
            WHEN null_count * 100 > count * 30 THEN 'Red'
            WHEN null_count * 100 > count * 10 THEN 'Yellow'
            ELSE 'Green' END AS flag
FROM scaled

),
summary AS (
  SELECT datasource, count(*) AS columns, sum(count) AS cells, sum(null_count) AS missing_cells,
         count_if(null_count = 0) AS full_columns, count_if(flag = 'Green') AS green_columns,
         count_if(flag = 'Yellow') AS yellow_columns, count_if(flag = 'Red') AS red_columns
  FROM report GROUP BY ROLLUP (datasource)
)
SELECT datasource, columns::BIGINT AS columns, cells::BIGINT AS cells, missing_cells::BIGINT AS missing_cells,
       CASE WHEN cells = 0 THEN NULL
            ELSE (((cells - missing_cells) * 10000) // cells
                  + CASE WHEN 2 * (((cells - missing_cells) * 10000) % cells) >= cells THEN 1 ELSE 0 END) / 100.0
       END::DOUBLE AS completeness_pct,
       full_columns::BIGINT AS full_columns, green_columns::BIGINT AS green_columns,
       yellow_columns::BIGINT AS yellow_columns, red_columns::BIGINT AS red_columns
FROM summary
