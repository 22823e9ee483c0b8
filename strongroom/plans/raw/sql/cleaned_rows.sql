-- Missing-value words become null; then white space is stripped from both ends.
SELECT
    regexp_replace(
        CASE WHEN NOT list_contains(
            ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
             '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'],
            COLUMNS(* EXCLUDE (load_ts))
        ) THEN COLUMNS(* EXCLUDE (load_ts)) END,
        '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
    ) AS "\0",
    load_ts
FROM delivered_rows
