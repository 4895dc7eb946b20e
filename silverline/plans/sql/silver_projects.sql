-- Silver projects: blanks to NULL, rows missing a required column dropped, defaults filled, date parts added.
WITH typed AS (
  SELECT CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
           CASE WHEN (name IS NULL OR trim(name, ' ') = '' OR name IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE name END AS name,
           CASE WHEN (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE department_id END AS department_id,
           CASE WHEN (client_id IS NULL OR trim(client_id, ' ') = '' OR client_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE client_id END AS client_id,
           start_date AS start_date,
           end_date AS end_date,
           CASE WHEN (status IS NULL OR trim(status, ' ') = '' OR status IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE status END AS status,
           TRY_CAST(budget AS DOUBLE) AS budget,
           CASE WHEN (priority IS NULL OR trim(priority, ' ') = '' OR priority IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE priority END AS priority,
           CASE WHEN (description IS NULL OR trim(description, ' ') = '' OR description IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE description END AS description,
           technologies AS technologies,
           TRY_CAST(team_size AS INTEGER) AS team_size,
           CASE WHEN (risk_level IS NULL OR trim(risk_level, ' ') = '' OR risk_level IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE risk_level END AS risk_level,
           CASE WHEN (success_metrics IS NULL OR trim(success_metrics, ' ') = '' OR success_metrics IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE success_metrics END AS success_metrics,
           CASE WHEN isnan(actual_cost) THEN NULL ELSE actual_cost END AS actual_cost,
           estimated_completion_date AS estimated_completion_date,
           CASE WHEN (project_type IS NULL OR trim(project_type, ' ') = '' OR project_type IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE project_type END AS project_type,
           CASE WHEN (complexity IS NULL OR trim(complexity, ' ') = '' OR complexity IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE complexity END AS complexity,
           TRY_CAST(dependencies AS INTEGER) AS dependencies,
           TRY_CAST(milestones_completed AS INTEGER) AS milestones_completed,
           TRY_CAST(total_milestones AS INTEGER) AS total_milestones,
           CASE WHEN isnan(quality_score) THEN NULL ELSE quality_score END AS quality_score,
           CASE WHEN (customer_feedback IS NULL OR trim(customer_feedback, ' ') = '' OR customer_feedback IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE customer_feedback END AS customer_feedback,
           CASE WHEN isnan(resource_utilization) THEN NULL ELSE resource_utilization END AS resource_utilization
  FROM projects
)
SELECT id,
         coalesce(name, 'Unknown') AS name,
         department_id,
         client_id,
         coalesce(start_date, DATE '0000-01-01') AS start_date,
         coalesce(end_date, DATE '0000-01-01') AS end_date,
         coalesce(status, 'Unknown') AS status,
         coalesce(budget, 0.0) AS budget,
         coalesce(priority, 'Unknown') AS priority,
         coalesce(description, 'Unknown') AS description,
         coalesce(list_filter(technologies, lambda x: x IS NOT NULL AND trim(x, ' ') <> ''), []::VARCHAR[]) AS technologies,
         coalesce(team_size, 0) AS team_size,
         coalesce(risk_level, 'Unknown') AS risk_level,
         coalesce(success_metrics, 'Unknown') AS success_metrics,
         coalesce(actual_cost, 0.0) AS actual_cost,
         coalesce(estimated_completion_date, DATE '0000-01-01') AS estimated_completion_date,
         coalesce(project_type, 'Unknown') AS project_type,
         coalesce(complexity, 'Unknown') AS complexity,
         coalesce(dependencies, 0) AS dependencies,
         coalesce(milestones_completed, 0) AS milestones_completed,
         coalesce(total_milestones, 0) AS total_milestones,
         coalesce(quality_score, 0.0) AS quality_score,
         coalesce(customer_feedback, 'Unknown') AS customer_feedback,
         coalesce(resource_utilization, 0.0) AS resource_utilization,
         current_timestamp AS received_at,
         year(coalesce(start_date, DATE '0000-01-01'))::INTEGER AS year_start_date,
         month(coalesce(start_date, DATE '0000-01-01'))::INTEGER AS month_start_date,
         day(coalesce(start_date, DATE '0000-01-01'))::INTEGER AS day_start_date
FROM typed
WHERE id IS NOT NULL AND department_id IS NOT NULL AND client_id IS NOT NULL
