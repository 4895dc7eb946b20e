-- Every project against every employee who knows one of its technologies.
WITH uses AS (
  SELECT DISTINCT id AS project_id, lower(trim(name, ' ')) AS name
  FROM (SELECT id, unnest(technologies) AS name FROM projects)
),
knows AS (
  SELECT DISTINCT id AS employee_id, lower(trim(name, ' ')) AS name
  FROM (SELECT id, unnest(CASE WHEN json_valid(skills) AND json_type(skills) = 'ARRAY' AND list_distinct(json_extract(skills, '$[*]')::VARCHAR[]) IS NOT NULL
                               THEN json_extract_string(skills, '$[*]') END) AS name
        FROM employees)
),
senior AS (SELECT id AS employee_id, max(years_experience) AS years_experience FROM employees GROUP BY id),
pairs AS (
  SELECT project_id, employee_id, list_sort(list(name)) AS matched
  FROM uses JOIN knows USING (name)
  WHERE name <> ''
  GROUP BY ALL
)
SELECT project_id,
       (row_number() OVER (PARTITION BY project_id ORDER BY len(matched) DESC, years_experience DESC, employee_id))::INTEGER AS rank,
       employee_id, matched, years_experience
FROM pairs JOIN senior USING (employee_id)
QUALIFY rank <= 5
