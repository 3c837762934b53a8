WITH facts (reference_name, key_value, amount) AS (
    SELECT 'order_customer', customer_id, total_amount FROM src_orders
    UNION ALL SELECT 'line_product', product_id, line_total FROM src_order_lines
    UNION ALL SELECT 'line_order', order_id, line_total FROM src_order_lines
    UNION ALL SELECT 'payment_order', order_id, payment_amount FROM src_payments
),
targets (reference_name, key_value) AS (
    SELECT 'order_customer', customer_id FROM src_customers
    UNION SELECT 'line_product', product_id FROM src_products
    UNION SELECT 'line_order', order_id FROM src_orders
    UNION SELECT 'payment_order', order_id FROM src_orders
),
orphans AS (
    SELECT reference_name, key_value, count(*) AS row_count,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
    FROM facts ANTI JOIN targets USING (reference_name, key_value)
    GROUP BY ALL
)
SELECT o.*, min(t.key_value) AS suggested_id
FROM orphans o
LEFT JOIN targets t
  ON o.reference_name = t.reference_name
 AND translate(trim(o.key_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
   = translate(trim(t.key_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL
