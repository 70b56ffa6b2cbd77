SELECT id, campaign_id, customer_id, targeted_date, channel,
    coalesce(targeted_date BETWEEN start_date AND end_date, false) AS in_window,
    coalesce(converted AND conversion_date BETWEEN targeted_date AND end_date + 7, false)
        AS valid_conversion,
    IF(valid_conversion, conversion_date - targeted_date, NULL)::INT AS days_to_convert,
    (row_number() OVER contacts)::INT AS touch_no,
    (targeted_date - lag(targeted_date) OVER contacts)::INT AS days_since_previous
FROM current_touches JOIN current_campaigns USING (campaign_id)
WHERE customer_id IS NOT NULL AND targeted_date IS NOT NULL
WINDOW contacts AS (PARTITION BY customer_id ORDER BY targeted_date, id)
