-- Current customers with their scores and segments.
-- uses: customer_history, order_fact, order_item_fact
WITH measured AS (
    SELECT customer_id, customer_name, customer_status, customer_tenure_segment, region,
           count(order_id) AS total_orders, ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS total_spent,
           avg(total_amount) AS avg_order_value, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date, min(DATE '2024-12-31' - order_date)::INT AS days_since_last_order
    FROM customer_history LEFT JOIN order_fact USING (customer_id)
    WHERE valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00' GROUP BY ALL
),
scored AS (
    SELECT measured.*, ifnull(products, 0) AS unique_products_purchased,
           ifnull(units, 0)::BIGINT AS total_items_purchased,
           1 + len([x FOR x IN [30, 60, 90, 180] IF days_since_last_order <= x])::INT AS recency_score,
           1 + len([x FOR x IN [10, 5, 3, 2] IF total_orders >= x])::INT AS frequency_score,
           1 + len([x FOR x IN [100000, 50000, 20000, 10000] IF total_spent >= x])::INT AS monetary_score
    FROM measured LEFT JOIN (
        SELECT customer_id, count(DISTINCT product_id) AS products, sum(quantity) AS units
        FROM order_item_fact GROUP BY ALL
    ) USING (customer_id)
)
SELECT *, format('{}{}{}', recency_score, frequency_score, monetary_score) AS rfm_score,
       CASE WHEN rfm_score GLOB '[45][45][45]' THEN 'Champions'
            WHEN rfm_score GLOB '[3-5][3-5][3-5]' THEN 'Loyal Customers'
            WHEN rfm_score GLOB '[45][12]?' THEN 'New Customers'
            WHEN rfm_score GLOB '[12][3-5]?' THEN 'At Risk'
            WHEN rfm_score GLOB '[12][12]?' THEN 'Lost Customers'
            ELSE 'Potential Loyalists' END AS customer_segment,
       CASE monetary_score WHEN 5 THEN 'High Value' WHEN 4 THEN 'Medium Value' ELSE 'Low Value' END
           AS customer_value_segment
FROM scored
