WITH
$first_rows,
$edited_customers,
unchanged AS (
    SELECT * FROM edited_customers INTERSECT SELECT * EXCLUDE (row_no) FROM first_customers
)
SELECT *,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM first_customers) THEN 'inserted'
            WHEN customer_id IN (SELECT customer_id FROM unchanged) THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM edited_customers
