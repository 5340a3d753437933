-- Five statistics and their bounds.
-- uses: staged_customers, staged_products
SELECT check_name, value_count, observed, low::DOUBLE AS min_value, high::DOUBLE AS max_value,
       (observed BETWEEN low AND high) IS TRUE AS passed
FROM (
    SELECT 'age_mean', count(age), avg(age), 18, 80 FROM staged_customers
    UNION ALL SELECT 'price_p95', count(unit_price), quantile_cont(unit_price::DOUBLE, 0.95), 100, 50000
    FROM staged_products
    UNION ALL SELECT 'margin_median', count(profit_margin), quantile_cont(profit_margin::DOUBLE, 0.5), 10, 70
    FROM staged_products
    UNION ALL SELECT 'total_stddev', count(total_amount), stddev_samp(total_amount), 100, 50000 FROM mall_orders
    UNION ALL SELECT 'quantity_mode', count(quantity),
        (SELECT quantity FROM mall_order_items GROUP BY quantity ORDER BY count(*) DESC, quantity LIMIT 1), 1, 3
    FROM mall_order_items
) AS measured(check_name, value_count, observed, low, high)
