SELECT DISTINCT upper(md5(upper(branch_code))) AS branch_sk, branch_code, branch_name
FROM (FROM sat_card_details UNION ALL BY NAME FROM sat_loan_details)
WHERE branch_code IS NOT NULL
