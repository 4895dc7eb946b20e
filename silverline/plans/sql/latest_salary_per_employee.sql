-- Each employee's most recent salary record.
WITH silver_salary_history AS (
  SELECT id, employee_id, coalesce(salary, 0) AS salary, coalesce(effective_date, DATE '0000-01-01') AS effective_date,
         coalesce(change_reason, 'Unknown') AS change_reason, department_id, coalesce(position, 'Unknown') AS position,
         coalesce(currency, 'Unknown') AS currency, coalesce(bonus_amount, 0) AS bonus_amount,
         year(coalesce(effective_date, DATE '0000-01-01')) AS year_effective_date
  FROM (
    SELECT CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id, CASE WHEN (employee_id IS NULL OR trim(employee_id, ' ') = '' OR employee_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE employee_id END AS employee_id, salary, effective_date,
           CASE WHEN (change_reason IS NULL OR trim(change_reason, ' ') = '' OR change_reason IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE change_reason END AS change_reason, CASE WHEN (department_id IS NULL OR trim(department_id, ' ') = '' OR department_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE department_id END AS department_id,
           CASE WHEN (position IS NULL OR trim(position, ' ') = '' OR position IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE position END AS position, CASE WHEN (currency IS NULL OR trim(currency, ' ') = '' OR currency IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE currency END AS currency, bonus_amount
    FROM salary_history
  )
  WHERE id IS NOT NULL AND employee_id IS NOT NULL AND department_id IS NOT NULL
)
SELECT employee_id, id, effective_date, salary, department_id, position, currency
FROM (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_date DESC, salary DESC, id DESC) AS rn
  FROM silver_salary_history
) WHERE rn = 1
