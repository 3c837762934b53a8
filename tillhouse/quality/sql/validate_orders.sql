SELECT row_no, order_id, customer_id, order_date, total_amount,
       concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'missing_id' END,
           CASE WHEN order_id IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY order_id)
                THEN 'duplicate_id' END,
           CASE WHEN order_date IS NULL THEN 'missing_date' END,
           CASE WHEN total_amount IS NULL THEN 'missing_amount' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.customer_id = o.customer_id)
                THEN 'unknown_customer' END) AS reasons
FROM src_orders o
QUALIFY reasons <> ''
