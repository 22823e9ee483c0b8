WITH forms AS (
    SELECT
        date_of_birth AS raw_text,
        CASE
            WHEN regexp_full_match(raw_text, '(?s)....-..-.. .*') THEN 'DATETIME'
            WHEN regexp_full_match(raw_text, '[^-/]{8}') THEN 'COMPACT'
            WHEN regexp_full_match(raw_text, '(?s)../../....') THEN 'SLASH'
            WHEN regexp_full_match(raw_text, '(?s)\d\d-..-....') AND raw_text[:2] > '12'
                THEN 'DAY_FIRST'
            WHEN regexp_full_match(raw_text, '(?s)..-..-....') THEN 'MONTH_FIRST'
            ELSE 'NONE'
        END AS date_form,
        CASE
            WHEN date_form = 'DATETIME' THEN raw_text[1:4] || raw_text[6:7] || raw_text[9:10]
            WHEN date_form = 'COMPACT' THEN raw_text
            WHEN date_form = 'DAY_FIRST' THEN raw_text[7:10] || raw_text[4:5] || raw_text[1:2]
            WHEN date_form <> 'NONE' THEN raw_text[7:10] || raw_text[1:2] || raw_text[4:5]
        END AS digits
    FROM raw_customer
    WHERE date_of_birth IS NOT NULL
)
SELECT
    raw_text, date_form,
    CASE WHEN regexp_full_match(digits, '\d{8}') AND digits[:4] <> '0000'
        THEN try_cast(digits[1:4] || '-' || digits[5:6] || '-' || digits[7:8] AS DATE)
    END AS date_of_birth,
    count(*) AS row_count
FROM forms
GROUP BY ALL
