-- Rows with a reference to no kept row, and the columns that hold such references.
WITH e AS (
  SELECT id, [CASE WHEN department_id NOT IN (SELECT id FROM departments) THEN 'department_id' END] AS unknown
  FROM employees
),
p AS (
  SELECT id, [CASE WHEN department_id NOT IN (SELECT id FROM departments) THEN 'department_id' END,
              CASE WHEN client_id NOT IN (SELECT id FROM accounts) THEN 'client_id' END] AS unknown
  FROM projects
),
kept_e AS (SELECT id FROM e WHERE len(list_filter(unknown, lambda x: x IS NOT NULL)) = 0),
kept_p AS (SELECT id FROM p WHERE len(list_filter(unknown, lambda x: x IS NOT NULL)) = 0),
judged AS (
  SELECT 'employees' AS table_name, * FROM e
  UNION ALL SELECT 'projects', * FROM p
  UNION ALL
  SELECT 'tasks', id, [CASE WHEN project_id NOT IN (FROM kept_p) THEN 'project_id' END,
                       CASE WHEN assigned_to NOT IN (FROM kept_e) THEN 'assigned_to' END]
  FROM tasks
  UNION ALL
  SELECT 'salary_history', id, [CASE WHEN employee_id NOT IN (FROM kept_e) THEN 'employee_id' END]
  FROM salary_history
)
SELECT table_name, id, list_filter(unknown, lambda x: x IS NOT NULL) AS unknown_parents
FROM judged
WHERE len(list_filter(unknown, lambda x: x IS NOT NULL)) > 0
