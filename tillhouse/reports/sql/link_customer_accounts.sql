WITH RECURSIVE
$first_rows,
contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM first_customers
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM first_customers
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact)
    WHERE contact NOT IN ('', 'unknown@till.example')
),
reached (customer_id, one) AS (
    SELECT customer_id, customer_id FROM first_customers
    UNION
    SELECT customer_id, other FROM reached JOIN links USING (one)
),
accounts AS (SELECT customer_id, min(one) AS person_id FROM reached GROUP BY ALL),
spends AS (SELECT customer_id, sum(total_amount) AS spend FROM src_orders GROUP BY ALL)
SELECT customer_id, person_id, count(*) OVER person AS account_count,
       coalesce(sum(spend) OVER person, 0)::DECIMAL(28, 2) AS person_spend
FROM accounts LEFT JOIN spends USING (customer_id)
WINDOW person AS (PARTITION BY person_id)
