-- Silver accounts: blanks to NULL, rows missing a required column dropped, defaults filled, date parts added.
WITH typed AS (
  SELECT CASE WHEN (id IS NULL OR trim(id, ' ') = '' OR id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE id END AS id,
           CASE WHEN (company_name IS NULL OR trim(company_name, ' ') = '' OR company_name IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE company_name END AS company_name,
           CASE WHEN (industry IS NULL OR trim(industry, ' ') = '' OR industry IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE industry END AS industry,
           CASE WHEN (contact_person IS NULL OR trim(contact_person, ' ') = '' OR contact_person IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE contact_person END AS contact_person,
           CASE WHEN (email IS NULL OR trim(email, ' ') = '' OR email IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE email END AS email,
           CASE WHEN (phone IS NULL OR trim(phone, ' ') = '' OR phone IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE phone END AS phone,
           CASE WHEN (address IS NULL OR trim(address, ' ') = '' OR address IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE address END AS address,
           CASE WHEN (country IS NULL OR trim(country, ' ') = '' OR country IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE country END AS country,
           CASE WHEN (contract_start_date IS NULL OR trim(contract_start_date, ' ') = '' OR contract_start_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE contract_start_date END AS contract_start_date,
           CASE WHEN regexp_matches(trim(contract_value, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(contract_value, ' ') AS INTEGER) END AS contract_value,
           CASE WHEN (status IS NULL OR trim(status, ' ') = '' OR status IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE status END AS status,
           CASE WHEN (account_manager_id IS NULL OR trim(account_manager_id, ' ') = '' OR account_manager_id IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE account_manager_id END AS account_manager_id,
           CASE WHEN regexp_matches(trim(annual_revenue, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(annual_revenue, ' ') AS INTEGER) END AS annual_revenue,
           CASE WHEN regexp_matches(trim(employee_count, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(employee_count, ' ') AS INTEGER) END AS employee_count,
           CASE WHEN (last_contact_date IS NULL OR trim(last_contact_date, ' ') = '' OR last_contact_date IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE last_contact_date END AS last_contact_date,
           CASE WHEN (customer_since IS NULL OR trim(customer_since, ' ') = '' OR customer_since IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE customer_since END AS customer_since,
           CASE WHEN regexp_matches(trim(churn_risk_score, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(churn_risk_score, ' ') AS FLOAT) END AS churn_risk_score,
           CASE WHEN regexp_matches(trim(satisfaction_score, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(satisfaction_score, ' ') AS FLOAT) END AS satisfaction_score,
           CASE WHEN (payment_history IS NULL OR trim(payment_history, ' ') = '' OR payment_history IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE payment_history END AS payment_history,
           CASE WHEN (contract_type IS NULL OR trim(contract_type, ' ') = '' OR contract_type IN ('', '[]', '{}', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', 'NaN', 'undefined', 'UNDEFINED')) THEN NULL ELSE contract_type END AS contract_type,
           CASE WHEN regexp_matches(trim(upsell_potential, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(trim(upsell_potential, ' ') AS FLOAT) END AS upsell_potential
  FROM accounts
)
SELECT id,
         coalesce(company_name, 'Unknown') AS company_name,
         coalesce(industry, 'Unknown') AS industry,
         coalesce(contact_person, 'Unknown') AS contact_person,
         coalesce(email, 'Unknown') AS email,
         coalesce(phone, 'Unknown') AS phone,
         coalesce(address, 'Unknown') AS address,
         coalesce(country, 'Unknown') AS country,
         coalesce(contract_start_date, '0000-01-01') AS contract_start_date,
         coalesce(contract_value, 0) AS contract_value,
         coalesce(status, 'Unknown') AS status,
         account_manager_id,
         coalesce(annual_revenue, 0) AS annual_revenue,
         coalesce(employee_count, 0) AS employee_count,
         coalesce(last_contact_date, '0000-01-01') AS last_contact_date,
         coalesce(customer_since, '0000-01-01') AS customer_since,
         coalesce(churn_risk_score, 0.0) AS churn_risk_score,
         coalesce(satisfaction_score, 0.0) AS satisfaction_score,
         coalesce(payment_history, 'Unknown') AS payment_history,
         coalesce(contract_type, 'Unknown') AS contract_type,
         coalesce(upsell_potential, 0.0) AS upsell_potential,
         current_timestamp AS received_at,
         year(CASE WHEN regexp_matches(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END)::INTEGER AS year_contract_start,
         month(CASE WHEN regexp_matches(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END)::INTEGER AS month_contract_start,
         day(CASE WHEN regexp_matches(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$') THEN TRY_CAST(regexp_extract(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 1) || '-' || lpad(regexp_extract(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 2), 2, '0') || '-' || lpad(regexp_extract(trim(coalesce(contract_start_date, '0000-01-01'), ' '), '(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([T ].*)?$', 3), 2, '0') AS DATE) END)::INTEGER AS day_contract_start
FROM typed
WHERE id IS NOT NULL AND account_manager_id IS NOT NULL
