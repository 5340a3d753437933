-- The row count and amount of each warehouse table.
-- uses: sales_wide, daily_sales, product_performance, customer_segments, order_processing
SELECT table_name, row_count, amount::DECIMAL(20, 2) AS amount
FROM (
    SELECT 'mall_customer_history', count(*), NULL FROM customer_history
    UNION ALL SELECT 'mall_product_history', count(*), NULL FROM product_history
    UNION ALL SELECT 'mall_date_dimension', count(*), NULL FROM calendar
    UNION ALL SELECT 'mall_order_fact', count(*), ifnull(sum(total_amount), 0) FROM order_fact
    UNION ALL SELECT 'mall_order_item_fact', count(*), ifnull(sum(line_total), 0) FROM order_item_fact
    UNION ALL SELECT 'mall_sales_wide', count(*), ifnull(sum(line_total), 0) FROM sales_wide
    UNION ALL SELECT 'mall_daily_sales', count(*), ifnull(sum(total_sales), 0) FROM daily_sales
    UNION ALL SELECT 'mall_product_performance', count(*), ifnull(sum(total_sales), 0) FROM product_performance
    UNION ALL SELECT 'mall_customer_segments', count(*), ifnull(sum(total_spent), 0) FROM customer_segments
    UNION ALL SELECT 'mall_order_processing', count(*), ifnull(sum(total_amount), 0) FROM order_processing
) AS stored(table_name, row_count, amount)
