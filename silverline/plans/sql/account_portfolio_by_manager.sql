-- Accounts, active accounts, contract value and churn risk per account manager.
WITH silver_accounts AS (
  SELECT id, account_manager_id, coalesce(status, 'Unknown') AS status, coalesce(contract_value, 0) AS contract_value,
         coalesce(churn_risk_score, 0.0) AS churn_risk_score
  FROM (
    SELECT CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id, CASE WHEN (account_manager_id IS NULL OR trim(account_manager_id, ' ') = '' OR account_manager_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE account_manager_id END AS account_manager_id, CASE WHEN (status IS NULL OR trim(status, ' ') = '' OR status IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE status END AS status,
           CASE WHEN regexp_matches(trim(contract_value, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(contract_value, ' ') AS INTEGER) END AS contract_value,
           CASE WHEN regexp_matches(trim(churn_risk_score, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(churn_risk_score, ' ') AS FLOAT) END AS churn_risk_score
    FROM accounts
  )
  WHERE id IS NOT NULL AND account_manager_id IS NOT NULL
)
SELECT account_manager_id, count(*) AS accounts, count_if(status = 'Active') AS active_accounts,
       sum(contract_value)::BIGINT AS total_contract_value, avg(churn_risk_score) AS avg_churn_risk
FROM silver_accounts GROUP BY ALL
