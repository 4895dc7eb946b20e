-- Company-wide totals over the department mart.
WITH silver_employees AS (
  SELECT id, department_id, coalesce(position, 'Unknown') AS position, hire_date, salary,
         coalesce(performance_score, 0.0) AS performance_score, coalesce(skills, 'Not available') AS skills,
         education, coalesce(years_experience, 0) AS years_experience,
         coalesce(certifications, 'Not available') AS certifications, coalesce(projects_assigned, 0) AS projects_assigned,
         coalesce(is_manager, false) AS is_manager, coalesce(overtime_hours, 0) AS overtime_hours,
         coalesce(vacation_days_used, 0) AS vacation_days_used, coalesce(vacation_days_remaining, 0) AS vacation_days_remaining,
         year(CASE WHEN regexp_matches(trim(hire_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(hire_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(hire_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(hire_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) AS year_hire_date
  FROM (
    SELECT CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id, CASE WHEN (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE department_id END AS department_id, CASE WHEN (position IS NULL OR trim(position, ' ') = '' OR position IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE position END AS position,
           CASE WHEN (hire_date IS NULL OR trim(hire_date, ' ') = '' OR hire_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE hire_date END AS hire_date, salary, CASE WHEN isnan(performance_score) THEN NULL ELSE performance_score END AS performance_score,
           CASE WHEN (skills IS NULL OR trim(skills, ' ') = '' OR skills IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE skills END AS skills, CASE WHEN (education IS NULL OR trim(education, ' ') = '' OR education IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE education END AS education, years_experience,
           CASE WHEN (certifications IS NULL OR trim(certifications, ' ') = '' OR certifications IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE certifications END AS certifications, projects_assigned, is_manager,
           CASE WHEN (employment_type IS NULL OR trim(employment_type, ' ') = '' OR employment_type IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE employment_type END AS employment_type, overtime_hours, vacation_days_used, vacation_days_remaining
    FROM employees
  )
  WHERE id IS NOT NULL AND department_id IS NOT NULL AND employment_type IS NOT NULL
    AND education IS NOT NULL AND hire_date IS NOT NULL
),
silver_departments AS (
  SELECT id,
         name,
         coalesce(budget, '0.0') AS budget,
         coalesce(location, 'Unknown') AS location,
         manager_id,
         coalesce(headcount, '0') AS headcount,
         coalesce(founded_date, '0000-01-01') AS founded_date,
         coalesce(description, 'Unknown') AS description,
         coalesce(tech_stack, 'Not available') AS tech_stack,
         coalesce(quarterly_budget, '0.0') AS quarterly_budget,
         coalesce(yearly_revenue, '0.0') AS yearly_revenue,
         cost_center,
         coalesce(region, 'Unknown') AS region,
         coalesce(office_size, '0') AS office_size,
         coalesce(last_audit_date, '0000-01-01') AS last_audit_date
  FROM (
    SELECT CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
           CASE WHEN (name IS NULL OR trim(name, ' ') = '' OR name IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE name END AS name,
           CASE WHEN (budget IS NULL OR trim(budget, ' ') = '' OR budget IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE budget END AS budget,
           CASE WHEN (location IS NULL OR trim(location, ' ') = '' OR location IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE location END AS location,
           CASE WHEN (manager_id IS NULL OR trim(manager_id, ' ') = '' OR manager_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE manager_id END AS manager_id,
           CASE WHEN (headcount IS NULL OR trim(headcount, ' ') = '' OR headcount IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE headcount END AS headcount,
           CASE WHEN (founded_date IS NULL OR trim(founded_date, ' ') = '' OR founded_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE founded_date END AS founded_date,
           CASE WHEN (description IS NULL OR trim(description, ' ') = '' OR description IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE description END AS description,
           CASE WHEN (tech_stack IS NULL OR trim(tech_stack, ' ') = '' OR tech_stack IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE tech_stack END AS tech_stack,
           CASE WHEN (quarterly_budget IS NULL OR trim(quarterly_budget, ' ') = '' OR quarterly_budget IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE quarterly_budget END AS quarterly_budget,
           CASE WHEN (yearly_revenue IS NULL OR trim(yearly_revenue, ' ') = '' OR yearly_revenue IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE yearly_revenue END AS yearly_revenue,
           CASE WHEN (cost_center IS NULL OR trim(cost_center, ' ') = '' OR cost_center IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE cost_center END AS cost_center,
           CASE WHEN (region IS NULL OR trim(region, ' ') = '' OR region IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE region END AS region,
           CASE WHEN (office_size IS NULL OR trim(office_size, ' ') = '' OR office_size IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE office_size END AS office_size,
           CASE WHEN (last_audit_date IS NULL OR trim(last_audit_date, ' ') = '' OR last_audit_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE last_audit_date END AS last_audit_date
    FROM departments
  )
  WHERE id IS NOT NULL AND manager_id IS NOT NULL
),
joined AS (
  SELECT d.region, d.id AS department_id, d.name AS department_name, d.budget, e.*
  FROM silver_employees e JOIN silver_departments d ON e.department_id = d.id
),
mart AS (
  SELECT region, department_id, department_name, sum(CASE WHEN regexp_matches(trim(budget, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(regexp_extract(trim(budget, ' '), '^([+-]?)', 1) || coalesce(nullif(regexp_extract(trim(budget, ' '), '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT) END)::BIGINT AS total_budget,
         count(*) AS total_employees, sum(salary)::DOUBLE AS total_salary_cost, avg(salary) AS avg_salary,
         avg(performance_score) AS avg_performance, sum(projects_assigned)::BIGINT AS total_projects
  FROM joined GROUP BY ALL
)
, totals AS (
  SELECT sum(total_budget)::BIGINT AS total_budget, sum(total_salary_cost) AS total_salary_cost,
         sum(total_projects)::BIGINT AS total_projects, sum(total_employees)::BIGINT AS total_employees
  FROM mart
)
SELECT *, round((total_projects::DOUBLE / nullif(total_employees, 0))::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS projects_per_employee,
       round((100.0 * total_salary_cost / nullif(total_budget, 0))::VARCHAR::DECIMAL(38,12), 2)::DOUBLE AS salary_budget_pct
FROM totals
