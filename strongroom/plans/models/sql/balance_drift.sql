WITH balances AS (
    SELECT
        account_type, snapshot_month, balance,
        min(snapshot_month) OVER (PARTITION BY account_type) AS baseline_month
    FROM latest_balances
    WHERE balance IS NOT NULL AND account_type IN ('CURRENT', 'TERM_DEPOSIT')
), deciles AS (
    SELECT account_type, [sorted[ceil(k * len(sorted) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT account_type, list(balance ORDER BY balance) AS sorted
        FROM balances
        WHERE snapshot_month = baseline_month
        GROUP BY ALL
    )
), months AS (
    SELECT
        account_type, snapshot_month, baseline_month, count(*) AS account_count,
        histogram(len([edge FOR edge IN edges IF edge < balance])) AS per_bin
    FROM balances
    JOIN deciles USING (account_type)
    GROUP BY ALL
), shares AS (
    SELECT *, (coalesce(per_bin[bin], 0)::DOUBLE + 0.5) / (account_count + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM months)
)
SELECT
    s.account_type, s.snapshot_month, s.baseline_month, s.account_count,
    sum((s.share - b.share) * ln(s.share / b.share)) AS psi
FROM shares s
JOIN shares b
    ON b.account_type = s.account_type AND b.snapshot_month = s.baseline_month AND b.bin = s.bin
GROUP BY ALL
