WITH
$delivered_cells,
sources (file_name, required, optional) AS (
    VALUES ('customers.csv', ['customer_id', 'first_name', 'last_name', 'email'],
                             ['phone', 'city', 'state', 'segment']),
           ('products.csv', ['product_id'],
            ['product_name', 'category', 'sub_category', 'brand', 'unit_price', 'status']),
           ('orders.csv', ['order_id', 'customer_id', 'order_date', 'total_amount'], ['status']),
           ('order_lines.csv', ['order_id', 'product_id'], ['quantity', 'line_total']),
           ('payments.csv', ['order_id'], ['payment_method', 'payment_amount'])
),
findings AS (
    SELECT *,
           list_sort([n FOR n IN required IF NOT list_contains(names, n)]) AS lacks_required,
           list_sort([n FOR n IN optional IF NOT list_contains(names, n)]) AS lacks_optional,
           list_sort(
               list_distinct([n FOR n IN names IF NOT list_contains(required || optional, n)]))
               AS unexpected
    FROM headers LEFT JOIN sources USING (file_name)
)
SELECT file_id, file_name,
       CASE WHEN required IS NULL THEN 'ignored'
            WHEN len(lacks_required) > 0 THEN 'rejected'
            ELSE 'accepted' END AS verdict,
       len([i FOR i IN range(1, len(names) + 1) IF names[i] <> written[i]])::INT AS renamed_count,
       if(required IS NULL, NULL, coalesce(array_to_string(lacks_required, ','), ''))
           AS missing_required,
       if(required IS NULL, NULL, coalesce(array_to_string(lacks_optional, ','), ''))
           AS missing_optional,
       if(required IS NULL, NULL, coalesce(array_to_string(unexpected, ','), ''))
           AS unexpected_columns,
       (SELECT count(*) FROM landing_lines l WHERE l.file_id = findings.file_id) AS line_count
FROM findings
