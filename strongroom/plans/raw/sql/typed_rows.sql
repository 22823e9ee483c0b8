-- Beside each text that should be a time or an amount, its reading as <name>_time or <name>_value.
SELECT
    *,
    upper(source_system) AS record_source,
    try_cast(left(regexp_extract(
        regexp_replace(COLUMNS('^.*(?:_date|_month|_timestamp)$'), '^0000', 'no year'),
        '^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?)?$'
    ), 26) AS TIMESTAMP) AS "\0_time",
    try_cast(regexp_extract(
        COLUMNS('^(?:balance|.*_amount)$'), '^[+-]?(\d+\.?\d*|\.\d+)$'
    ) AS DECIMAL(18, 2)) AS "\0_value"
FROM cleaned_rows
