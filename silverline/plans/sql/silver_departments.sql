-- Silver departments: blanks to NULL, rows missing a required column dropped, defaults filled, date parts added.
WITH typed AS (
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
         coalesce(last_audit_date, '0000-01-01') AS last_audit_date,
         current_timestamp AS received_at,
         year(CASE WHEN regexp_matches(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END)::INTEGER AS year_founded_date,
         month(CASE WHEN regexp_matches(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END)::INTEGER AS month_founded_date,
         day(CASE WHEN regexp_matches(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(coalesce(founded_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END)::INTEGER AS day_founded_date
FROM typed
WHERE id IS NOT NULL AND manager_id IS NOT NULL
