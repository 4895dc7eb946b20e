-- Each cleaned employee's education coded 0-5.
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
)
SELECT id, education, (CASE education WHEN 'High School' THEN 1 WHEN 'Associate''s Degree' THEN 2 WHEN 'Bachelor''s Degree' THEN 3 WHEN 'Master''s Degree' THEN 4 WHEN 'PhD' THEN 5 ELSE 0 END)::INTEGER AS education_level FROM silver_employees
