-- Hours worked times the hourly salary of the assignee's latest record by the task's date.
WITH work AS (
  SELECT DISTINCT id, project_id, assigned_to, actual_hours,
         try_cast(regexp_extract(trim(created_date, ' '), '(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([T ].*)?$', 1) AS DATE) AS created
  FROM tasks
  WHERE actual_hours > 0
),
priced AS (
  SELECT work.*, salary, currency
  FROM work LEFT JOIN salary_history AS h
    ON employee_id = assigned_to AND salary > 0 AND year(effective_date) > 0
       AND effective_date <= created AND year(created) > 0
  QUALIFY row_number() OVER (PARTITION BY work.id ORDER BY effective_date DESC, salary DESC, h.id DESC) = 1
)
SELECT project_id, currency, count(*) AS tasks, sum(actual_hours)::BIGINT AS actual_hours,
       sum(actual_hours * salary / 2080.0::DOUBLE) AS labour_cost
FROM priced
GROUP BY project_id, currency
