WITH counted AS (
    SELECT
        kind, snapshot_month, sum(held)::BIGINT AS counted_units,
        sum(average::DECIMAL(38, 4) * held)::DECIMAL(38, 2) AS counted_total
    FROM monthly_counts
    WHERE held > 0
    GROUP BY ALL
), expanded AS (
    SELECT kind, snapshot_month, count(*) AS n, sum(amount) AS expanded_total
    FROM monthly_holdings
    GROUP BY ALL
)
SELECT
    kind, snapshot_month, counted_units, coalesce(n, 0) AS expanded_rows,
    counted_units - expanded_rows AS missing_units, counted_total, expanded_total
FROM counted
LEFT JOIN expanded USING (kind, snapshot_month)
