-- Blank, unparseable and valid values in each raw date-text column.
WITH counts AS (
  SELECT 'departments' AS datasource, 'founded_date' AS "column", count(*) AS rows, count_if((founded_date IS NULL OR trim(founded_date, ' ') = '' OR founded_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (founded_date IS NULL OR trim(founded_date, ' ') = '' OR founded_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(founded_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(founded_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(founded_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(founded_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM departments
  UNION ALL
  SELECT 'departments' AS datasource, 'last_audit_date' AS "column", count(*) AS rows, count_if((last_audit_date IS NULL OR trim(last_audit_date, ' ') = '' OR last_audit_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (last_audit_date IS NULL OR trim(last_audit_date, ' ') = '' OR last_audit_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(last_audit_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(last_audit_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(last_audit_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(last_audit_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM departments
  UNION ALL
  SELECT 'employees' AS datasource, 'hire_date' AS "column", count(*) AS rows, count_if((hire_date IS NULL OR trim(hire_date, ' ') = '' OR hire_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (hire_date IS NULL OR trim(hire_date, ' ') = '' OR hire_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(hire_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(hire_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(hire_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(hire_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM employees
  UNION ALL
  SELECT 'employees' AS datasource, 'last_review_date' AS "column", count(*) AS rows, count_if((last_review_date IS NULL OR trim(last_review_date, ' ') = '' OR last_review_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (last_review_date IS NULL OR trim(last_review_date, ' ') = '' OR last_review_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(last_review_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(last_review_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(last_review_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(last_review_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM employees
  UNION ALL
  SELECT 'employees' AS datasource, 'next_review_date' AS "column", count(*) AS rows, count_if((next_review_date IS NULL OR trim(next_review_date, ' ') = '' OR next_review_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (next_review_date IS NULL OR trim(next_review_date, ' ') = '' OR next_review_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(next_review_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(next_review_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(next_review_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(next_review_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM employees
  UNION ALL
  SELECT 'accounts' AS datasource, 'contract_start_date' AS "column", count(*) AS rows, count_if((contract_start_date IS NULL OR trim(contract_start_date, ' ') = '' OR contract_start_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (contract_start_date IS NULL OR trim(contract_start_date, ' ') = '' OR contract_start_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(contract_start_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(contract_start_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(contract_start_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(contract_start_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM accounts
  UNION ALL
  SELECT 'accounts' AS datasource, 'last_contact_date' AS "column", count(*) AS rows, count_if((last_contact_date IS NULL OR trim(last_contact_date, ' ') = '' OR last_contact_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (last_contact_date IS NULL OR trim(last_contact_date, ' ') = '' OR last_contact_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(last_contact_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(last_contact_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(last_contact_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(last_contact_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM accounts
  UNION ALL
  SELECT 'accounts' AS datasource, 'customer_since' AS "column", count(*) AS rows, count_if((customer_since IS NULL OR trim(customer_since, ' ') = '' OR customer_since IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (customer_since IS NULL OR trim(customer_since, ' ') = '' OR customer_since IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(customer_since, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(customer_since, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(customer_since, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(customer_since, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM accounts
  UNION ALL
  SELECT 'tasks' AS datasource, 'created_date' AS "column", count(*) AS rows, count_if((created_date IS NULL OR trim(created_date, ' ') = '' OR created_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (created_date IS NULL OR trim(created_date, ' ') = '' OR created_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(created_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(created_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(created_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(created_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM tasks
  UNION ALL
  SELECT 'tasks' AS datasource, 'due_date' AS "column", count(*) AS rows, count_if((due_date IS NULL OR trim(due_date, ' ') = '' OR due_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED'))) AS blank,
         count_if(NOT (due_date IS NULL OR trim(due_date, ' ') = '' OR due_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) AND (CASE WHEN regexp_matches(trim(due_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(due_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(due_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(due_date, ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END) IS NULL) AS unparseable FROM tasks
)
SELECT datasource, "column", rows::BIGINT AS rows, blank::BIGINT AS blank, unparseable::BIGINT AS unparseable,
       (rows - blank - unparseable)::BIGINT AS parsed
FROM counts
