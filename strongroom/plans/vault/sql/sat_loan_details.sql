SELECT * FROM hashed_loans
QUALIFY rank() OVER (PARTITION BY loan_hk, hash_diff ORDER BY load_ts) = 1
