-- The most frequent spelling of each category, ignoring case, padding, underscores and line breaks.
WITH cells AS (
  SELECT 'departments' AS table_name, * FROM (UNPIVOT (SELECT region, location FROM departments) ON COLUMNS(*) INTO NAME "column" VALUE value)
  UNION ALL SELECT 'employees', * FROM (UNPIVOT (SELECT position, education, employment_type, work_location FROM employees) ON COLUMNS(*) INTO NAME "column" VALUE value)
  UNION ALL SELECT 'accounts', * FROM (UNPIVOT (SELECT industry, country, status, payment_history, contract_type FROM accounts) ON COLUMNS(*) INTO NAME "column" VALUE value)
  UNION ALL SELECT 'projects', * FROM (UNPIVOT (SELECT status, priority, risk_level, project_type, complexity FROM projects) ON COLUMNS(*) INTO NAME "column" VALUE value)
  UNION ALL SELECT 'tasks', * FROM (UNPIVOT (SELECT status, priority FROM tasks) ON COLUMNS(*) INTO NAME "column" VALUE value)
  UNION ALL SELECT 'salary_history', * FROM (UNPIVOT (SELECT change_reason, position, currency FROM salary_history) ON COLUMNS(*) INTO NAME "column" VALUE value)
),
counted AS (
  SELECT *, count(*) AS rows, trim(regexp_replace(lower(value), '[_ \t\r\n]+', ' ', 'g'), ' ') AS form
  FROM cells GROUP BY table_name, "column", value
)
SELECT table_name, "column", value,
       CASE WHEN form IN ('', 'unknown', 'null', 'none', 'n/a', 'nan', 'undefined', '[]', '{}') THEN 'Unknown'
            ELSE first_value(value) OVER (PARTITION BY table_name, "column", form ORDER BY rows DESC, value) END AS standard_value,
       rows
FROM counted
