-- Each summary row with the units it counts. The amount is worked out in whole numbers.
WITH listed AS (
    SELECT
        *,
        (average::DECIMAL(38, 4) * 10000)::HUGEINT * (17 * held + 6 * seq - 3) AS numerator,
        2000 * held AS denominator
    FROM monthly_counts
    JOIN holding_lifetimes USING (customer_number, kind)
    WHERE seq <= held
)
SELECT
    *,
    (
        (sign(numerator) * ((2 * abs(numerator) + denominator) // (2 * denominator)))::DECIMAL(30)
        * 0.01
    )::DECIMAL(18, 2) AS amount
FROM listed
