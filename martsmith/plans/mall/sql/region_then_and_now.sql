-- Orders by the region of their customer's version then and now.
-- uses: order_fact, customer_history
SELECT earlier.region AS region_then, present.region AS region_now, count(*) AS order_count,
       count(DISTINCT o.customer_id) AS customer_count, sum(total_amount)::DECIMAL(20, 2) AS total_sales,
       count(*) FILTER (earlier.valid_to <> TIMESTAMPTZ '9999-12-31 00:00:00+00') AS superseded_orders,
       count(*) FILTER (earlier.customer_status <> present.customer_status) AS status_changed_orders
FROM order_fact o
LEFT JOIN customer_history earlier ON earlier.customer_id = o.customer_id AND earlier.version_no = customer_version
LEFT JOIN customer_history present
    ON present.customer_id = o.customer_id AND present.valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00'
GROUP BY ALL
