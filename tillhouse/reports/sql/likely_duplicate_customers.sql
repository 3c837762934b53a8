WITH
$first_rows,
accounts AS (
    SELECT customer_id,
           nullif(regexp_replace(lower(COLUMNS(['first_name', 'last_name', 'city', 'state'])),
                                 '[ \t\r\n]', '', 'g'), '')
    FROM first_customers
),
neighbours AS (
    SELECT a.customer_id, b.customer_id AS other_customer_id, a.last_name AS x, b.last_name AS y
    FROM accounts a JOIN accounts b USING (first_name, city, state)
    WHERE a.customer_id < b.customer_id
)
SELECT customer_id, other_customer_id, (x <> y)::INT AS name_distance
FROM neighbours
-- DuckDB's levenshtein counts bytes, so the one differing place is searched for directly.
WHERE len([i FOR i IN range(0, length(x) + 1)
           IF left(x, i) = left(y, i)
              AND (x[i + 2:] = y[i + 2:] OR x[i + 1:] = y[i + 2:] OR x[i + 2:] = y[i + 1:])]) > 0
