WITH cells AS (
    SELECT * FROM cleaned_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (source_system, table_name, load_ts)))
    )
)
SELECT
    source_system, table_name, column_name,
    count(load_ts) AS row_count,
    count(load_ts) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    coalesce(sum(length(cell)), 0)::BIGINT AS char_total
FROM delivered_columns
LEFT JOIN cells USING (source_system, table_name, column_name)
GROUP BY ALL
