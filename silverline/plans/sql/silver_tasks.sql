-- Silver tasks: blanks to NULL, rows missing a required column dropped, defaults filled, date parts added.
WITH typed AS (
  SELECT CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
           CASE WHEN (project_id IS NULL OR trim(project_id, ' ') = '' OR project_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE project_id END AS project_id,
           CASE WHEN (name IS NULL OR trim(name, ' ') = '' OR name IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE name END AS name,
           CASE WHEN (description IS NULL OR trim(description, ' ') = '' OR description IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE description END AS description,
           CASE WHEN (status IS NULL OR trim(status, ' ') = '' OR status IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE status END AS status,
           CASE WHEN (priority IS NULL OR trim(priority, ' ') = '' OR priority IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE priority END AS priority,
           CASE WHEN (assigned_to IS NULL OR trim(assigned_to, ' ') = '' OR assigned_to IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE assigned_to END AS assigned_to,
           CASE WHEN (created_date IS NULL OR trim(created_date, ' ') = '' OR created_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE created_date END AS created_date,
           CASE WHEN (due_date IS NULL OR trim(due_date, ' ') = '' OR due_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE due_date END AS due_date,
           estimated_hours AS estimated_hours,
           actual_hours AS actual_hours,
           CASE WHEN (dependencies IS NULL OR trim(dependencies, ' ') = '' OR dependencies IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE dependencies END AS dependencies,
           CASE WHEN (tags IS NULL OR trim(tags, ' ') = '' OR tags IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE tags END AS tags
  FROM tasks
)
SELECT id,
         project_id,
         coalesce(name, 'Unknown') AS name,
         coalesce(description, 'Unknown') AS description,
         coalesce(status, 'Unknown') AS status,
         coalesce(priority, 'Unknown') AS priority,
         assigned_to,
         coalesce(created_date, '0000-01-01') AS created_date,
         coalesce(due_date, '0000-01-01') AS due_date,
         coalesce(estimated_hours, 0) AS estimated_hours,
         coalesce(actual_hours, 0) AS actual_hours,
         coalesce(dependencies, '0') AS dependencies,
         coalesce(tags, 'Not available') AS tags,
         current_timestamp AS received_at,
         year(CASE WHEN regexp_matches(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END)::INTEGER AS year_created_date,
         month(CASE WHEN regexp_matches(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END)::INTEGER AS month_created_date,
         day(CASE WHEN regexp_matches(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(coalesce(created_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END)::INTEGER AS day_created_date
FROM typed
WHERE id IS NOT NULL AND project_id IS NOT NULL AND assigned_to IS NOT NULL
