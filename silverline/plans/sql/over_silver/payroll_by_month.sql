-- Each employee's record in force at every month's end, looked up month by month.
WITH paid AS (
  SELECT * FROM salary_history WHERE salary > 0 AND year(effective_date) > 0
),
months AS (
  SELECT last_day(m::DATE) AS month
  FROM (SELECT unnest(generate_series(date_trunc('month', min(effective_date)), date_trunc('month', max(effective_date)), INTERVAL 1 MONTH)) AS m FROM paid)
),
in_force AS (
  SELECT month, employee_id, department_id, currency, salary,
         row_number() OVER (PARTITION BY month, employee_id ORDER BY effective_date DESC, salary DESC, id DESC) AS place
  FROM months JOIN paid ON effective_date <= month
)
SELECT month, department_id, currency, count(*) AS employees, sum(salary)::BIGINT AS total_salary
FROM in_force
WHERE place = 1
GROUP BY ALL
