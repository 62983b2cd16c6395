WITH typed AS (
    SELECT *,
        if(regexp_full_match(created_on, '\d\d?/\d\d?/\d{4}'),
            try_strptime(created_on, '%m/%d/%Y'), NULL)::DATE AS created,
        if(regexp_full_match(activated_on, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d'),
            try_strptime(activated_on, '%m/%d/%Y %H:%M:%S'), NULL) AS activated
    FROM counterparties
    WHERE extract_name = 'contract'
)
SELECT rank() OVER (ORDER BY company_name NULLS LAST, country NULLS LAST) AS sort_rank,
    company_name, country, web_address, created_by AS company_created_by, created AS company_created_date,
    contract_number,
    additional_parties AS contract_additional_parties, contract_group, contract_status, contract_manager,
    manager_department AS contract_manager_department, manager_email AS contract_manager_email, contract_type,
    fund_incentive AS strategic_fund_incentive, contract_description, requestor_name, requestor_login,
    requestor_department, requestor_email, requestor_status AS requestor_employee_status,
    supervisor_name AS requestor_supervisor_name, supervisor_email AS requestor_supervisor_email,
    activated_by AS contract_activated_by, activated AS contract_activated_date, refreshed_at AS data_refreshed_on
FROM typed
WHERE (created IS NULL) = (created_on IS NULL) AND (activated IS NULL) = (activated_on IS NULL)
