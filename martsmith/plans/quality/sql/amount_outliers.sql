-- Prices and order totals beyond three standard deviations.
-- uses: present_products
SELECT *, avg(value) OVER measure AS mean_value, stddev_samp(value) OVER measure AS stddev_value,
       abs(value - mean_value) / nullif(stddev_value, 0) AS z_score
FROM (
    SELECT 'product_price' AS metric_name, product_id AS row_id, unit_price AS value FROM present_products
    UNION ALL SELECT 'order_amount', order_id, total_amount FROM mall_orders
)
WINDOW measure AS (PARTITION BY metric_name) QUALIFY round(z_score, 11) > 3
