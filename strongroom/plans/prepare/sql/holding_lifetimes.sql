WITH changes AS (
    SELECT
        *,
        held - lag(held, 1, 0) OVER (PARTITION BY customer_number, kind ORDER BY snapshot_month)
            AS change
    FROM (SELECT DISTINCT * FROM monthly_counts)
), moves AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_number, kind, change > 0 ORDER BY snapshot_month)
            AS seq
    FROM (SELECT *, unnest(range(abs(change))) FROM changes)
), dated AS (
    SELECT
        *,
        date_trunc('month', snapshot_month)::DATE
            + ((seq - 1) % day(last_day(snapshot_month)))::INT AS moved_on
    FROM moves
)
SELECT
    customer_number, kind, seq,
    kind || '_' || upper(md5(customer_number || '_' || kind || '_' || seq))[:30] AS holding_id,
    min(moved_on) FILTER (change > 0) AS open_date,
    min(moved_on) FILTER (change < 0 AND kind NOT IN ('CR', 'DE')) AS close_date
FROM dated
GROUP BY customer_number, kind, seq
HAVING open_date IS NOT NULL
