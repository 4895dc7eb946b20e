-- Per account row: its projects and their tasks, each id once.
WITH owned AS (
  SELECT client_id, id, max(budget) AS budget, max(actual_cost) AS cost FROM projects GROUP BY client_id, id
),
work AS (
  SELECT DISTINCT client_id, tasks.id, actual_hours FROM tasks JOIN owned ON owned.id = project_id
)
SELECT id AS account_id, company_name, industry, status, contract_value,
       (SELECT count(*) FROM owned WHERE client_id = accounts.id) AS projects,
       (SELECT coalesce(sum(budget), 0) FROM owned WHERE client_id = accounts.id) AS total_budget,
       (SELECT coalesce(sum(cost), 0) FROM owned WHERE client_id = accounts.id) AS total_actual_cost,
       (SELECT count(*) FROM work WHERE client_id = accounts.id) AS tasks,
       (SELECT coalesce(sum(actual_hours), 0)::BIGINT FROM work WHERE client_id = accounts.id) AS total_actual_hours
FROM accounts
