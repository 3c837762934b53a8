WITH
$first_rows,
standard AS (
    SELECT customer_id,
           nullif(array_to_string(
               [upper(word[1]) || lower(word[2:])
                FOR word IN regexp_extract_all(first_name, '[^ \t\r\n]+')], ' '), '') AS first_name,
           nullif(array_to_string(
               [upper(word[1]) || lower(word[2:])
                FOR word IN regexp_extract_all(last_name, '[^ \t\r\n]+')], ' '), '') AS last_name
    FROM first_customers
)
SELECT s.*, [s.first_name, s.last_name] IS DISTINCT FROM [c.first_name, c.last_name] AS changed
FROM standard s JOIN first_customers c USING (customer_id)
