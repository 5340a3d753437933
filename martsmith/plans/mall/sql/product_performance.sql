-- Current products with their sales, ranks and classes.
-- uses: product_history, order_item_fact
WITH measured AS (
    SELECT product_id, product_name, sku, p.unit_price, price_tier, category_name, supplier_name, product_status,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers,
           ifnull(sum(quantity), 0)::BIGINT AS total_quantity_sold,
           ifnull(sum(line_total), 0)::DECIMAL(20, 2) AS total_sales, avg(i.unit_price) AS avg_selling_price,
           min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
           min(DATE '2024-12-31' - order_date)::INT AS days_since_last_sale
    FROM product_history p LEFT JOIN order_item_fact i USING (product_id)
    WHERE valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00' GROUP BY ALL
)
SELECT * EXCLUDE (outsold_by, idle),
       count(*) OVER (ORDER BY -total_sales, product_id) AS sales_rank,
       count(*) OVER (ORDER BY -total_quantity_sold, product_id) AS quantity_rank,
       count(*) OVER (ORDER BY -unique_customers, product_id) AS customer_rank,
       percent_rank() OVER (ORDER BY total_sales) AS sales_percentile,
       CASE WHEN outsold_by <= 0.2 THEN 'A' WHEN outsold_by <= 0.5 THEN 'B' ELSE 'C' END AS abc_category,
       CASE WHEN idle <= 30 THEN 'Active' WHEN idle <= 90 THEN 'Declining' WHEN idle <= 180 THEN 'At Risk'
            ELSE 'Inactive' END AS product_lifecycle_stage
FROM (
    SELECT *, percent_rank() OVER (ORDER BY -total_sales) AS outsold_by, days_since_last_sale AS idle
    FROM measured
)
