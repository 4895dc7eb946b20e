-- Projects counted afresh on every day on which one begins or has just ended.
WITH once AS (
  SELECT max(row(start_date, end_date, department_id)) AS p FROM projects GROUP BY id
),
periods AS (
  SELECT struct_extract(p, 3) AS department_id, struct_extract(p, 1) AS begun,
         CASE WHEN year(struct_extract(p, 2)) > 0 THEN struct_extract(p, 2) ELSE DATE '9999-01-01' END AS ended
  FROM once
  WHERE year(struct_extract(p, 1)) > 0
),
valid AS (SELECT * FROM periods WHERE ended >= begun),
days AS (
  SELECT department_id, begun AS day FROM valid
  UNION
  SELECT department_id, ended + 1 FROM valid WHERE ended < DATE '9999-01-01'
),
counted AS (
  SELECT d.department_id, d.day, count(v.begun) AS running
  FROM days d LEFT JOIN valid v
    ON v.department_id IS NOT DISTINCT FROM d.department_id AND d.day BETWEEN v.begun AND v.ended
  GROUP BY ALL
),
peaks AS (
  SELECT department_id, max(running) AS peak_projects, arg_max(day, (running, -epoch(day))) AS peak_from
  FROM counted GROUP BY department_id
)
SELECT p.department_id,
       (SELECT count(*) FROM valid v WHERE v.department_id IS NOT DISTINCT FROM p.department_id) AS projects,
       p.peak_projects, p.peak_from,
       (SELECT min(c.day) - 1 FROM counted c
        WHERE c.department_id IS NOT DISTINCT FROM p.department_id AND c.day > p.peak_from AND c.running < p.peak_projects) AS peak_until
FROM peaks p
