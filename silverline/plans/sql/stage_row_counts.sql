-- Rows entering and leaving each stage of the six silver jobs.
WITH counts AS (
  SELECT 'departments' AS table_name, count(*) AS raw, count_if(NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (manager_id IS NULL OR trim(manager_id, ' ') = '' OR manager_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS kept FROM departments
  UNION ALL
  SELECT 'employees' AS table_name, count(*) AS raw, count_if(NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (employment_type IS NULL OR trim(employment_type, ' ') = '' OR employment_type IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (education IS NULL OR trim(education, ' ') = '' OR education IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (hire_date IS NULL OR trim(hire_date, ' ') = '' OR hire_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS kept FROM employees
  UNION ALL
  SELECT 'accounts' AS table_name, count(*) AS raw, count_if(NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (account_manager_id IS NULL OR trim(account_manager_id, ' ') = '' OR account_manager_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS kept FROM accounts
  UNION ALL
  SELECT 'projects' AS table_name, count(*) AS raw, count_if(NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (client_id IS NULL OR trim(client_id, ' ') = '' OR client_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS kept FROM projects
  UNION ALL
  SELECT 'tasks' AS table_name, count(*) AS raw, count_if(NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (project_id IS NULL OR trim(project_id, ' ') = '' OR project_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (assigned_to IS NULL OR trim(assigned_to, ' ') = '' OR assigned_to IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS kept FROM tasks
  UNION ALL
  SELECT 'salary_history' AS table_name, count(*) AS raw, count_if(NOT (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (employee_id IS NULL OR trim(employee_id, ' ') = '' OR employee_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND NOT (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS kept FROM salary_history
),
stages AS (
  SELECT * FROM (VALUES ('read', 1), ('normalize_missing', 2), ('stamp', 3), ('require_columns', 4),
                        ('fill_defaults', 5), ('date_parts', 6)) AS s(stage, stage_order)
)
SELECT table_name, stage, stage_order::INTEGER AS stage_order,
       (CASE WHEN stage_order > 4 THEN kept ELSE raw END)::BIGINT AS rows_in,
       (CASE WHEN stage_order > 3 THEN kept ELSE raw END)::BIGINT AS rows_out,
       (CASE WHEN stage_order > 4 THEN kept ELSE raw END - CASE WHEN stage_order > 3 THEN kept ELSE raw END)::BIGINT AS dropped
FROM counts CROSS JOIN stages
