-- Arrivals of tasks dated before the latest date among all arrivals of earlier days.
WITH dated AS (
  SELECT id, max(try_cast(regexp_extract(trim(created_date, ' '), '(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([T ].*)?$', 1) AS DATE)) AS created_on
  FROM tasks
  GROUP BY id
),
arrived AS (
  SELECT task_id, arrived_on, created_on,
         max(created_on) OVER (
           ORDER BY arrived_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
         ) AS latest_before
  FROM task_arrivals JOIN dated ON id = task_id
  WHERE year(created_on) > 0
)
SELECT task_id, arrived_on, created_on, latest_before,
       date_diff('day', created_on, latest_before)::INTEGER AS days_late
FROM arrived
WHERE created_on < latest_before
