-- Each customer after all edits. Needs the first rows.
edited_customers AS (
    SELECT customer_id, first_name, last_name, email, phone, city, state, segment
    FROM (SELECT *, 0 AS is_edit FROM first_customers
          UNION ALL BY NAME
          SELECT *, 1 AS is_edit FROM customer_updates WHERE customer_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY is_edit DESC, modified_at DESC NULLS LAST, row_no DESC
    ) = 1
)
