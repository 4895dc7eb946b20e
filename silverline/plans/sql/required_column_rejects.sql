-- Raw rows dropped for a blank required column, naming those columns.
WITH rejects AS (
  SELECT 'departments' AS table_name, CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
         list_filter([CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'id' END, CASE WHEN (manager_id IS NULL OR trim(manager_id, ' ') = '' OR manager_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'manager_id' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM departments
  UNION ALL
  SELECT 'employees' AS table_name, CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
         list_filter([CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'id' END, CASE WHEN (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'department_id' END, CASE WHEN (employment_type IS NULL OR trim(employment_type, ' ') = '' OR employment_type IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'employment_type' END, CASE WHEN (education IS NULL OR trim(education, ' ') = '' OR education IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'education' END, CASE WHEN (hire_date IS NULL OR trim(hire_date, ' ') = '' OR hire_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'hire_date' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM employees
  UNION ALL
  SELECT 'accounts' AS table_name, CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
         list_filter([CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'id' END, CASE WHEN (account_manager_id IS NULL OR trim(account_manager_id, ' ') = '' OR account_manager_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'account_manager_id' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM accounts
  UNION ALL
  SELECT 'projects' AS table_name, CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
         list_filter([CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'id' END, CASE WHEN (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'department_id' END, CASE WHEN (client_id IS NULL OR trim(client_id, ' ') = '' OR client_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'client_id' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM projects
  UNION ALL
  SELECT 'tasks' AS table_name, CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
         list_filter([CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'id' END, CASE WHEN (project_id IS NULL OR trim(project_id, ' ') = '' OR project_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'project_id' END, CASE WHEN (assigned_to IS NULL OR trim(assigned_to, ' ') = '' OR assigned_to IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'assigned_to' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM tasks
  UNION ALL
  SELECT 'salary_history' AS table_name, CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
         list_filter([CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'id' END, CASE WHEN (employee_id IS NULL OR trim(employee_id, ' ') = '' OR employee_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'employee_id' END, CASE WHEN (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN 'department_id' END], lambda x: x IS NOT NULL) AS missing_columns
  FROM salary_history
)
SELECT table_name, id, missing_columns FROM rejects WHERE len(missing_columns) > 0
