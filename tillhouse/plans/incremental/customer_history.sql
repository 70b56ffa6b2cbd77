WITH sightings AS (
    SELECT *, [customer_name, email, phone, city, state, country, customer_status] AS details
    FROM customers WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at
        ORDER BY customer_name DESC, email DESC, phone DESC, city DESC, state DESC, country DESC,
            signup_date DESC, customer_status DESC
    ) = 1
), changes AS (
    FROM sightings
    QUALIFY lag(details) OVER (PARTITION BY customer_id ORDER BY updated_at) IS DISTINCT FROM details
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version_no,
    customer_name, email, phone, city, state, country, customer_status,
    updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY updated_at)
