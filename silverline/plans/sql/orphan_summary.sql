-- References and orphans per parent-child relationship.
WITH refs AS (
  SELECT 'employees' AS child_table, 'department_id' AS child_column, 'departments' AS parent_table,
         CASE WHEN (c.id IS NULL OR trim(c.id, ' ') = '' OR c.id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE c.id END AS child_id, c.department_id AS ref,
         c.department_id IN (SELECT id FROM departments WHERE NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS matched
  FROM employees c WHERE NOT (c.department_id IS NULL OR trim(c.department_id, ' ') = '' OR c.department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))
  UNION ALL
  SELECT 'projects' AS child_table, 'department_id' AS child_column, 'departments' AS parent_table,
         CASE WHEN (c.id IS NULL OR trim(c.id, ' ') = '' OR c.id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE c.id END AS child_id, c.department_id AS ref,
         c.department_id IN (SELECT id FROM departments WHERE NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS matched
  FROM projects c WHERE NOT (c.department_id IS NULL OR trim(c.department_id, ' ') = '' OR c.department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))
  UNION ALL
  SELECT 'salary_history' AS child_table, 'department_id' AS child_column, 'departments' AS parent_table,
         CASE WHEN (c.id IS NULL OR trim(c.id, ' ') = '' OR c.id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE c.id END AS child_id, c.department_id AS ref,
         c.department_id IN (SELECT id FROM departments WHERE NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS matched
  FROM salary_history c WHERE NOT (c.department_id IS NULL OR trim(c.department_id, ' ') = '' OR c.department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))
  UNION ALL
  SELECT 'projects' AS child_table, 'client_id' AS child_column, 'accounts' AS parent_table,
         CASE WHEN (c.id IS NULL OR trim(c.id, ' ') = '' OR c.id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE c.id END AS child_id, c.client_id AS ref,
         c.client_id IN (SELECT id FROM accounts WHERE NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS matched
  FROM projects c WHERE NOT (c.client_id IS NULL OR trim(c.client_id, ' ') = '' OR c.client_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))
  UNION ALL
  SELECT 'tasks' AS child_table, 'project_id' AS child_column, 'projects' AS parent_table,
         CASE WHEN (c.id IS NULL OR trim(c.id, ' ') = '' OR c.id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE c.id END AS child_id, c.project_id AS ref,
         c.project_id IN (SELECT id FROM projects WHERE NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS matched
  FROM tasks c WHERE NOT (c.project_id IS NULL OR trim(c.project_id, ' ') = '' OR c.project_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))
  UNION ALL
  SELECT 'tasks' AS child_table, 'assigned_to' AS child_column, 'employees' AS parent_table,
         CASE WHEN (c.id IS NULL OR trim(c.id, ' ') = '' OR c.id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE c.id END AS child_id, c.assigned_to AS ref,
         c.assigned_to IN (SELECT id FROM employees WHERE NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS matched
  FROM tasks c WHERE NOT (c.assigned_to IS NULL OR trim(c.assigned_to, ' ') = '' OR c.assigned_to IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))
  UNION ALL
  SELECT 'salary_history' AS child_table, 'employee_id' AS child_column, 'employees' AS parent_table,
         CASE WHEN (c.id IS NULL OR trim(c.id, ' ') = '' OR c.id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE c.id END AS child_id, c.employee_id AS ref,
         c.employee_id IN (SELECT id FROM employees WHERE NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS matched
  FROM salary_history c WHERE NOT (c.employee_id IS NULL OR trim(c.employee_id, ' ') = '' OR c.employee_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))
  UNION ALL
  SELECT 'accounts' AS child_table, 'account_manager_id' AS child_column, 'employees' AS parent_table,
         CASE WHEN (c.id IS NULL OR trim(c.id, ' ') = '' OR c.id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE c.id END AS child_id, c.account_manager_id AS ref,
         c.account_manager_id IN (SELECT id FROM employees WHERE NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS matched
  FROM accounts c WHERE NOT (c.account_manager_id IS NULL OR trim(c.account_manager_id, ' ') = '' OR c.account_manager_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))
  UNION ALL
  SELECT 'departments' AS child_table, 'manager_id' AS child_column, 'employees' AS parent_table,
         CASE WHEN (c.id IS NULL OR trim(c.id, ' ') = '' OR c.id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE c.id END AS child_id, c.manager_id AS ref,
         c.manager_id IN (SELECT id FROM employees WHERE NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS matched
  FROM departments c WHERE NOT (c.manager_id IS NULL OR trim(c.manager_id, ' ') = '' OR c.manager_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))
)
, counts AS (
  SELECT child_table, child_column, parent_table, count(*) AS refs, count_if(NOT matched) AS orphans
  FROM refs GROUP BY ALL
)
SELECT child_table, child_column, parent_table, refs::BIGINT AS "references", orphans::BIGINT AS orphans,
       CASE WHEN refs = 0 THEN NULL
            ELSE ((orphans * 10000) // refs + CASE WHEN 2 * ((orphans * 10000) % refs) >= refs THEN 1 ELSE 0 END) / 100.0
       END::DOUBLE AS orphan_pct
FROM counts
