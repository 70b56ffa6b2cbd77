WITH RECURSIVE contacts AS (
    SELECT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS contact
    FROM current_customers WHERE regexp_full_match(contact, '[^@\s]+@[^@\s]+\.[^@\s]+')
    UNION ALL
    SELECT customer_id, phone FROM current_customers WHERE regexp_full_match(phone, '[0-9]{10,15}')
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts
), reach (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM current_customers
    WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT origin, b FROM reach JOIN (FROM links UNION SELECT b, a FROM links) ON a = customer_id
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY customer_id
