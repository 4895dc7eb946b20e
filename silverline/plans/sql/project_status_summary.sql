-- Projects, budget, cost, quality and milestones per department and status.
WITH silver_projects AS (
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
SELECT department_id, status, count(*) AS projects, sum(budget) AS total_budget, sum(actual_cost) AS total_actual_cost,
       avg(quality_score) AS avg_quality_score, sum(milestones_completed)::BIGINT AS milestones_completed,
       sum(total_milestones)::BIGINT AS total_milestones
FROM silver_projects GROUP BY ALL
