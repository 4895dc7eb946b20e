-- Every task listed day by day, its estimate divided by the number of days.
WITH dated AS (
  SELECT DISTINCT id, assigned_to, estimated_hours,
         try_cast(regexp_extract(trim(created_date, ' '), '(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([T ].*)?$', 1) AS DATE) AS created,
         try_cast(regexp_extract(trim(due_date, ' '), '(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([T ].*)?$', 1) AS DATE) AS due
  FROM tasks
),
judged AS (
  SELECT *, coalesce(created <= due AND year(created) > 0 AND year(due) > 0, false) AS planned FROM dated
),
days AS (
  SELECT id, assigned_to, date_trunc('week', day)::DATE AS week, estimated_hours / (date_diff('day', created, due) + 1) AS hours
  FROM (SELECT *, unnest(generate_series(created, due, INTERVAL 1 DAY)) AS day FROM judged WHERE planned)
  UNION ALL
  SELECT id, assigned_to, NULL, estimated_hours FROM judged WHERE NOT planned
)
SELECT assigned_to, week, count(DISTINCT id) AS tasks, sum(hours)::DOUBLE AS planned_hours
FROM days
GROUP BY ALL
