WITH given AS (
    SELECT customer_number, trans_date, coalesce(sum(trans_amount), 0) AS source_total
    FROM hourly_transaction
    GROUP BY ALL
), expanded AS (
    SELECT customer_number, trans_date, count(*) AS n, sum(part) AS amount
    FROM split_transactions
    GROUP BY ALL
)
SELECT
    customer_number, trans_date, source_total,
    coalesce(n, 0) AS expanded_rows,
    coalesce(amount, 0) AS expanded_total,
    expanded_total - source_total AS difference,
    CASE
        WHEN difference = 0 THEN 'EXACT'
        WHEN abs(difference) * 200 <= expanded_rows THEN 'ROUNDING'
        ELSE 'MISMATCH'
    END AS status
FROM given
LEFT JOIN expanded USING (customer_number, trans_date)
