WITH
$first_rows,
edits AS (
    SELECT * FROM customer_updates WHERE customer_id IS NOT NULL AND modified_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, modified_at ORDER BY row_no DESC) = 1
),
states AS (
    SELECT *, [first_name, last_name, email, phone, city, state, segment] AS content
    FROM (SELECT * FROM first_customers UNION ALL BY NAME SELECT * FROM edits)
),
changes AS (
    SELECT * FROM states
    QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY customer_id ORDER BY modified_at NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no,
       first_name, last_name, email, phone, city, state, segment,
       modified_at AS valid_from, lead(modified_at) OVER in_time AS valid_to,
       lead(modified_at) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY modified_at NULLS FIRST)
