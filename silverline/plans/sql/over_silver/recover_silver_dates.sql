-- Date texts that are not yyyy-m-d, and the date that another layout gives them.
WITH texts AS (
  SELECT 'departments' AS table_name, unnest([{'c': 'founded_date', 'v': founded_date}, {'c': 'last_audit_date', 'v': last_audit_date}]) AS x FROM departments
  UNION ALL
  SELECT 'employees', unnest([{'c': 'hire_date', 'v': hire_date}, {'c': 'last_review_date', 'v': last_review_date}, {'c': 'next_review_date', 'v': next_review_date}]) FROM employees
  UNION ALL
  SELECT 'accounts', unnest([{'c': 'contract_start_date', 'v': contract_start_date}, {'c': 'last_contact_date', 'v': last_contact_date}, {'c': 'customer_since', 'v': customer_since}]) FROM accounts
  UNION ALL
  SELECT 'tasks', unnest([{'c': 'created_date', 'v': created_date}, {'c': 'due_date', 'v': due_date}]) FROM tasks
),
unread AS (
  SELECT table_name, x.c AS "column", x.v AS value, trim(x.v, ' ') AS t
  FROM texts
  WHERE x.v IS NOT NULL
    AND try_cast(regexp_extract(trim(x.v, ' '), '(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([T ].*)?$', 1) AS DATE) IS NULL
),
named AS (
  SELECT *, coalesce(
    try_cast(regexp_replace(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', '\3-\2-\1') AS DATE),
    try_cast(regexp_replace(t, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', '\1-\2-\3') AS DATE),
    try_cast(regexp_replace(t, '^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$', '\3-\1-\2') AS DATE)) AS date
  FROM unread
)
SELECT table_name, "column", value, CASE WHEN year(date) > 0 THEN date END AS recovered, count(*) AS rows
FROM named
GROUP BY ALL
