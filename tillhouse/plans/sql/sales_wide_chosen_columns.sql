WITH
$first_rows
SELECT order_id, o.status, product_id, p.status AS status_prod, unit_price, email,
       o.row_no, c.row_no AS row_no_cust,
       o.arrived_at, l.arrived_at AS arrived_at_line, y.arrived_at AS arrived_at_pay
FROM src_orders o
JOIN src_order_lines l USING (order_id)
JOIN first_products p USING (product_id)
JOIN first_customers c USING (customer_id)
LEFT JOIN src_payments y USING (order_id)
