-- Sales per day with orders, and their trend over those days.
-- uses: order_fact, order_item_fact, calendar
WITH days AS (
    SELECT date_key, weekday_flag, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
           sum(total_amount)::DECIMAL(20, 2) AS total_sales, avg(total_amount) AS avg_order_value,
           sum(ifnull(COLUMNS('^(subtotal|tax_amount|shipping_fee)$'), 0))::DECIMAL(20, 2)
    FROM order_fact JOIN calendar ON date_key = order_date GROUP BY date_key, weekday_flag
),
sold AS (
    SELECT order_date AS date_key, count(DISTINCT product_id) AS products, sum(quantity) AS units,
           sum(line_total) AS amount
    FROM order_item_fact GROUP BY ALL
)
SELECT days.*, ifnull(products, 0) AS unique_products_sold, ifnull(units, 0)::BIGINT AS total_quantity_sold,
       ifnull(amount, 0)::DECIMAL(20, 2) AS total_product_sales,
       lag(total_sales) OVER by_day AS prev_day_sales, (total_sales - prev_day_sales)::DECIMAL(20, 2) AS sales_change,
       avg(total_sales) OVER (by_day ROWS 6 PRECEDING) AS sales_7day_avg,
       avg(total_sales) OVER (by_day ROWS 29 PRECEDING) AS sales_30day_avg
FROM days LEFT JOIN sold USING (date_key)
WINDOW by_day AS (ORDER BY date_key)
