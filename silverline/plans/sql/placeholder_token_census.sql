-- Placeholder and blank forms in raw text columns, with how cleaning and profiling treat them.
WITH cells AS (
  SELECT 'departments' AS datasource, "column", CASE WHEN form = chr(0) || 'NULL' THEN NULL ELSE form END AS form
  FROM (UNPIVOT (SELECT coalesce(id, chr(0) || 'NULL') AS id, coalesce(name, chr(0) || 'NULL') AS name, coalesce(budget, chr(0) || 'NULL') AS budget, coalesce(location, chr(0) || 'NULL') AS location, coalesce(manager_id, chr(0) || 'NULL') AS manager_id, coalesce(headcount, chr(0) || 'NULL') AS headcount, coalesce(founded_date, chr(0) || 'NULL') AS founded_date, coalesce(description, chr(0) || 'NULL') AS description, coalesce(tech_stack, chr(0) || 'NULL') AS tech_stack, coalesce(quarterly_budget, chr(0) || 'NULL') AS quarterly_budget, coalesce(yearly_revenue, chr(0) || 'NULL') AS yearly_revenue, coalesce(cost_center, chr(0) || 'NULL') AS cost_center, coalesce(region, chr(0) || 'NULL') AS region, coalesce(office_size, chr(0) || 'NULL') AS office_size, coalesce(last_audit_date, chr(0) || 'NULL') AS last_audit_date FROM departments) ON COLUMNS(*) INTO NAME "column" VALUE form)
  UNION ALL
  SELECT 'employees' AS datasource, "column", CASE WHEN form = chr(0) || 'NULL' THEN NULL ELSE form END AS form
  FROM (UNPIVOT (SELECT coalesce(id, chr(0) || 'NULL') AS id, coalesce(name, chr(0) || 'NULL') AS name, coalesce(email, chr(0) || 'NULL') AS email, coalesce(department_id, chr(0) || 'NULL') AS department_id, coalesce(position, chr(0) || 'NULL') AS position, coalesce(hire_date, chr(0) || 'NULL') AS hire_date, coalesce(skills, chr(0) || 'NULL') AS skills, coalesce(education, chr(0) || 'NULL') AS education, coalesce(certifications, chr(0) || 'NULL') AS certifications, coalesce(phone, chr(0) || 'NULL') AS phone, coalesce(address, chr(0) || 'NULL') AS address, coalesce(emergency_contact, chr(0) || 'NULL') AS emergency_contact, coalesce(emergency_phone, chr(0) || 'NULL') AS emergency_phone, coalesce(work_location, chr(0) || 'NULL') AS work_location, coalesce(employment_type, chr(0) || 'NULL') AS employment_type, coalesce(last_review_date, chr(0) || 'NULL') AS last_review_date, coalesce(next_review_date, chr(0) || 'NULL') AS next_review_date FROM employees) ON COLUMNS(*) INTO NAME "column" VALUE form)
  UNION ALL
  SELECT 'accounts' AS datasource, "column", CASE WHEN form = chr(0) || 'NULL' THEN NULL ELSE form END AS form
  FROM (UNPIVOT (SELECT coalesce(id, chr(0) || 'NULL') AS id, coalesce(company_name, chr(0) || 'NULL') AS company_name, coalesce(industry, chr(0) || 'NULL') AS industry, coalesce(contact_person, chr(0) || 'NULL') AS contact_person, coalesce(email, chr(0) || 'NULL') AS email, coalesce(phone, chr(0) || 'NULL') AS phone, coalesce(address, chr(0) || 'NULL') AS address, coalesce(country, chr(0) || 'NULL') AS country, coalesce(contract_start_date, chr(0) || 'NULL') AS contract_start_date, coalesce(contract_value, chr(0) || 'NULL') AS contract_value, coalesce(status, chr(0) || 'NULL') AS status, coalesce(account_manager_id, chr(0) || 'NULL') AS account_manager_id, coalesce(annual_revenue, chr(0) || 'NULL') AS annual_revenue, coalesce(employee_count, chr(0) || 'NULL') AS employee_count, coalesce(last_contact_date, chr(0) || 'NULL') AS last_contact_date, coalesce(customer_since, chr(0) || 'NULL') AS customer_since, coalesce(churn_risk_score, chr(0) || 'NULL') AS churn_risk_score, coalesce(satisfaction_score, chr(0) || 'NULL') AS satisfaction_score, coalesce(payment_history, chr(0) || 'NULL') AS payment_history, coalesce(contract_type, chr(0) || 'NULL') AS contract_type, coalesce(upsell_potential, chr(0) || 'NULL') AS upsell_potential FROM accounts) ON COLUMNS(*) INTO NAME "column" VALUE form)
  UNION ALL
  SELECT 'projects' AS datasource, "column", CASE WHEN form = chr(0) || 'NULL' THEN NULL ELSE form END AS form
  FROM (UNPIVOT (SELECT coalesce(id, chr(0) || 'NULL') AS id, coalesce(name, chr(0) || 'NULL') AS name, coalesce(department_id, chr(0) || 'NULL') AS department_id, coalesce(client_id, chr(0) || 'NULL') AS client_id, coalesce(status, chr(0) || 'NULL') AS status, coalesce(priority, chr(0) || 'NULL') AS priority, coalesce(description, chr(0) || 'NULL') AS description, coalesce(risk_level, chr(0) || 'NULL') AS risk_level, coalesce(success_metrics, chr(0) || 'NULL') AS success_metrics, coalesce(project_type, chr(0) || 'NULL') AS project_type, coalesce(complexity, chr(0) || 'NULL') AS complexity, coalesce(customer_feedback, chr(0) || 'NULL') AS customer_feedback FROM projects) ON COLUMNS(*) INTO NAME "column" VALUE form)
  UNION ALL
  SELECT 'tasks' AS datasource, "column", CASE WHEN form = chr(0) || 'NULL' THEN NULL ELSE form END AS form
  FROM (UNPIVOT (SELECT coalesce(id, chr(0) || 'NULL') AS id, coalesce(project_id, chr(0) || 'NULL') AS project_id, coalesce(name, chr(0) || 'NULL') AS name, coalesce(description, chr(0) || 'NULL') AS description, coalesce(status, chr(0) || 'NULL') AS status, coalesce(priority, chr(0) || 'NULL') AS priority, coalesce(assigned_to, chr(0) || 'NULL') AS assigned_to, coalesce(created_date, chr(0) || 'NULL') AS created_date, coalesce(due_date, chr(0) || 'NULL') AS due_date, coalesce(dependencies, chr(0) || 'NULL') AS dependencies, coalesce(tags, chr(0) || 'NULL') AS tags FROM tasks) ON COLUMNS(*) INTO NAME "column" VALUE form)
  UNION ALL
  SELECT 'salary_history' AS datasource, "column", CASE WHEN form = chr(0) || 'NULL' THEN NULL ELSE form END AS form
  FROM (UNPIVOT (SELECT coalesce(id, chr(0) || 'NULL') AS id, coalesce(employee_id, chr(0) || 'NULL') AS employee_id, coalesce(change_reason, chr(0) || 'NULL') AS change_reason, coalesce(department_id, chr(0) || 'NULL') AS department_id, coalesce(position, chr(0) || 'NULL') AS position, coalesce(currency, chr(0) || 'NULL') AS currency FROM salary_history) ON COLUMNS(*) INTO NAME "column" VALUE form)
)
, forms AS (
  SELECT datasource, "column", form, count(*) AS rows FROM cells
  WHERE form IS NULL OR lower(regexp_replace(form, '^[ \t]+|[ \t]+$', '', 'g')) = '' OR lower(regexp_replace(form, '^[ \t]+|[ \t]+$', '', 'g')) IN ('null', 'none', 'n/a', '[]', '{}', 'undefined', 'nan')
  GROUP BY ALL
)
SELECT datasource, "column", form, rows::BIGINT AS rows, (form IS NULL OR trim(form, ' ') = '' OR form IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AS cleaned_to_null,
       (form IS NULL OR trim(form, ' ') = '' OR lower(form) = 'nan'
        OR form IN ('null', 'NULL', 'None', 'N/A', 'n/a', '[]', '{}', 'undefined', 'UNDEFINED')) AS profiled_missing
FROM forms
