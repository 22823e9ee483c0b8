SELECT * FROM hashed_cards
QUALIFY rank() OVER (PARTITION BY card_hk, hash_diff ORDER BY load_ts) = 1
