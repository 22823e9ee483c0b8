SELECT DISTINCT upper(md5(upper(fin_inst_id))) AS fin_inst_sk, fin_inst_id, fin_inst_name
FROM sat_transaction_details
WHERE fin_inst_id IS NOT NULL
