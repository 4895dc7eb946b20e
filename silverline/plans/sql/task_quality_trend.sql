-- Missing values of every delivery's tasks, column by column.
WITH once AS (SELECT DISTINCT ON (id) * FROM tasks),
cells AS (
  SELECT arrived_on, unnest([
    {'c': 'id', 'v': id}, {'c': 'project_id', 'v': project_id}, {'c': 'name', 'v': name}, {'c': 'description', 'v': description},
    {'c': 'status', 'v': status}, {'c': 'priority', 'v': priority}, {'c': 'assigned_to', 'v': assigned_to},
    {'c': 'created_date', 'v': created_date}, {'c': 'due_date', 'v': due_date},
    {'c': 'estimated_hours', 'v': estimated_hours::VARCHAR}, {'c': 'actual_hours', 'v': actual_hours::VARCHAR},
    {'c': 'dependencies', 'v': dependencies}, {'c': 'tags', 'v': tags}]) AS x
  FROM task_arrivals JOIN once ON id = task_id
),
counted AS (
  SELECT arrived_on, x.c AS "column", count(*) AS n,
         count(*) FILTER (x.v IS NULL OR trim(x.v, ' ') = '' OR lower(x.v) = 'nan'
                          OR x.v IN ('null', 'NULL', 'None', 'N/A', 'n/a', '[]', '{}', 'undefined', 'UNDEFINED')) AS missing
  FROM cells
  GROUP BY ALL
),
graded AS (
  SELECT *, CASE WHEN 100 * missing > 30 * n THEN 'Red' WHEN 100 * missing > 10 * n THEN 'Yellow' ELSE 'Green' END AS flag,
         (10000 * missing) // n AS whole, (10000 * missing) % n AS rest
  FROM counted
),
compared AS (
  SELECT *, lag(flag) OVER (PARTITION BY "column" ORDER BY arrived_on) AS previous_flag FROM graded
)
SELECT arrived_on, "column", missing AS null_count, n AS count,
       (whole + CASE WHEN 2 * rest > n OR (2 * rest = n AND whole % 2 = 1) THEN 1 ELSE 0 END) / 100.0::DOUBLE AS null_percentage,
       flag, previous_flag,
       coalesce(list_position(['Green', 'Yellow', 'Red'], flag) > list_position(['Green', 'Yellow', 'Red'], previous_flag), false) AS alert
FROM compared
