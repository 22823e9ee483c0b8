WITH RECURSIVE people AS (
    SELECT DISTINCT upper(customer_number) AS person FROM raw_customer
    WHERE customer_number IS NOT NULL
), held AS (
    SELECT * FROM (
        SELECT upper(customer_number) AS person, 1 AS kind, upper(legal_id) AS id FROM raw_customer
        UNION SELECT upper(customer_number), 2, upper(account_id) FROM raw_deposit
        UNION SELECT upper(customer_number), 3, upper(loan_id) FROM raw_lending
    )
    SEMI JOIN people USING (person)
    WHERE id <> ''
), reach (person, reached) AS (
    SELECT person, person FROM people
    UNION
    SELECT reach.person, other.person
    FROM reach
    JOIN held own ON own.person = reached
    JOIN held other ON other.kind = own.kind AND other.id = own.id
), members AS (
    SELECT person AS customer_number, min(reached) AS group_id, count(*) AS group_size
    FROM reach
    GROUP BY ALL
), exposures AS (
    SELECT group_id, sum(loan_amount) AS exposure
    FROM (
        SELECT DISTINCT group_id, fact_loan_sk, loan_amount
        FROM fact_loan_snapshot
        JOIN members ON customer_number = upper(customer_id)
        WHERE is_outstanding = 1
    )
    GROUP BY ALL
)
SELECT customer_number, group_id, group_size, coalesce(exposure, 0) AS group_exposure
FROM members
LEFT JOIN exposures USING (group_id)
