-- Tasks and hours per department through each task's project.
WITH silver_tasks AS (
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
         coalesce(tags, 'Not available') AS tags
  FROM (
    SELECT CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
           CASE WHEN (project_id IS NULL OR trim(project_id, ' ') = '' OR project_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE project_id END AS project_id,
           CASE WHEN (name IS NULL OR trim(name, ' ') = '' OR name IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE name END AS name,
           CASE WHEN (description IS NULL OR trim(description, ' ') = '' OR description IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE description END AS description,
           CASE WHEN (status IS NULL OR trim(status, ' ') = '' OR status IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE status END AS status,
           CASE WHEN (priority IS NULL OR trim(priority, ' ') = '' OR priority IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE priority END AS priority,
           CASE WHEN (assigned_to IS NULL OR trim(assigned_to, ' ') = '' OR assigned_to IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE assigned_to END AS assigned_to,
           CASE WHEN (created_date IS NULL OR trim(created_date, ' ') = '' OR created_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE created_date END AS created_date,
           CASE WHEN (due_date IS NULL OR trim(due_date, ' ') = '' OR due_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE due_date END AS due_date,
           estimated_hours,
           actual_hours,
           CASE WHEN (dependencies IS NULL OR trim(dependencies, ' ') = '' OR dependencies IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE dependencies END AS dependencies,
           CASE WHEN (tags IS NULL OR trim(tags, ' ') = '' OR tags IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE tags END AS tags
    FROM tasks
  )
  WHERE id IS NOT NULL AND project_id IS NOT NULL AND assigned_to IS NOT NULL
),
silver_projects AS (
  SELECT id, department_id, coalesce(status, 'Unknown') AS status, coalesce(budget, 0.0) AS budget,
         coalesce(actual_cost, 0.0) AS actual_cost, coalesce(quality_score, 0.0) AS quality_score,
         coalesce(milestones_completed, 0) AS milestones_completed, coalesce(total_milestones, 0) AS total_milestones,
         coalesce(list_filter(technologies, lambda x: x IS NOT NULL AND trim(x, ' ') <> ''), []::VARCHAR[]) AS technologies
  FROM (
    SELECT CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id, CASE WHEN (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE department_id END AS department_id, CASE WHEN (client_id IS NULL OR trim(client_id, ' ') = '' OR client_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE client_id END AS client_id,
           CASE WHEN (status IS NULL OR trim(status, ' ') = '' OR status IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE status END AS status, budget::DOUBLE AS budget, CASE WHEN isnan(actual_cost) THEN NULL ELSE actual_cost END AS actual_cost,
           CASE WHEN isnan(quality_score) THEN NULL ELSE quality_score END AS quality_score, TRY_CAST(milestones_completed AS INTEGER) AS milestones_completed,
           TRY_CAST(total_milestones AS INTEGER) AS total_milestones, technologies
    FROM projects
  )
  WHERE id IS NOT NULL AND department_id IS NOT NULL AND client_id IS NOT NULL
)
, pd AS (SELECT DISTINCT id AS project_id, department_id FROM silver_projects)
SELECT pd.department_id, count(*) AS tasks, count(DISTINCT t.project_id) AS projects,
       sum(t.estimated_hours)::BIGINT AS total_estimated_hours, sum(t.actual_hours)::BIGINT AS total_actual_hours
FROM silver_tasks t JOIN pd ON t.project_id = pd.project_id GROUP BY pd.department_id
