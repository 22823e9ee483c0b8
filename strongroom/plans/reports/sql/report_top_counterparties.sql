WITH banks AS (
    SELECT
        strftime(trans_timestamp, '%Y-%m') AS trans_month, upper(fin_inst_id) AS fin_inst_id,
        count(*) AS txn_count, sum(amount_vnd) AS total_vnd
    FROM latest_transactions
    JOIN fx_convert USING (transaction_hk)
    WHERE amount_vnd IS NOT NULL AND trans_timestamp IS NOT NULL AND fin_inst_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    trans_month,
    (row_number() OVER (PARTITION BY trans_month ORDER BY total_vnd DESC, fin_inst_id))::INT
        AS month_rank,
    fin_inst_id, txn_count, total_vnd,
    total_vnd::DOUBLE / (sum(total_vnd) OVER (PARTITION BY trans_month))::DOUBLE AS month_share
FROM banks
QUALIFY month_rank <= 10
