-- What each delivery brings, by the earliest delivery of every task.
WITH known AS (
  SELECT id, min(year_created_date) AS y, min(month_created_date) AS m, min(day_created_date) AS d FROM tasks GROUP BY id
),
brought AS (
  SELECT arrived_on, id, (y, m, d) AS date_parts,
         id IS NOT NULL AND row_number() OVER (PARTITION BY task_id ORDER BY arrived_on) = 1 AS is_new
  FROM task_arrivals LEFT JOIN known ON id = task_id
)
SELECT arrived_on, count(*) AS arrivals, count(*) FILTER (id IS NULL) AS unusable, count(*) FILTER (is_new) AS new_tasks,
       count(*) FILTER (id IS NOT NULL AND NOT is_new) AS resent,
       count(DISTINCT date_parts::VARCHAR) FILTER (is_new) AS changed_dates
FROM brought
GROUP BY arrived_on
