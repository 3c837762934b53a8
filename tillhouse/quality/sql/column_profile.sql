WITH cells AS (
    SELECT 'src_customers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'src_products' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'src_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'src_order_lines' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_order_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'src_payments' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
frequencies AS (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
profiled AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE starts_with(table_name, 'src_') AND column_name NOT IN ('row_no', 'arrived_at')
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       first(cell ORDER BY n DESC, cell) FILTER (is_text AND cell IS NOT NULL) AS top_value,
       (max(length(cell)) FILTER (is_text))::INT AS max_length,
       if(is_text, coalesce(sum(n) FILTER (regexp_matches(cell, '\A[ \t]|[ \t]\z')), 0), NULL)
           ::BIGINT AS padded_count
FROM profiled LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
