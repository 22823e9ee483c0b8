-- Each hourly total once per transaction n, with its equal part worked out in whole cents.
WITH counted AS (
    SELECT *, (trans_amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents, trans_no::BIGINT AS parts
    FROM hourly_transaction
    WHERE trans_no > 0
)
SELECT
    *,
    ((sign(cents) * ((2 * abs(cents) + parts) // (2 * parts)))::DECIMAL(30) * 0.01)::DECIMAL(18, 2)
        AS part,
    unnest(generate_series(1, parts)) AS n
FROM counted
