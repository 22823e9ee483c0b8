SELECT
    snapshot_month, account_type,
    count(*) AS account_count,
    count(*) FILTER (is_open = 1) AS open_count,
    count(*) FILTER (is_balance_suspect = 1) AS suspect_count,
    sum(balance) AS total_balance,
    avg(balance) AS avg_balance
FROM latest_balances
GROUP BY ALL
