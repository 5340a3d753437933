-- Sales per calendar day from the first order to the end of 2024, and their trend.
-- uses: calendar
WITH sold AS (SELECT * FROM mall_orders WHERE total_amount > 0 AND order_date >= '2020-01-01'),
days AS (
    SELECT date_key, count(order_id) AS order_count, ifnull(sum(total_amount), 0)::DECIMAL(20, 2) AS total_sales
    FROM calendar LEFT JOIN sold ON order_date = date_key
    WHERE date_key BETWEEN (SELECT min(order_date) FROM sold) AND '2024-12-31' GROUP BY ALL
)
SELECT *, lag(total_sales) OVER by_day AS prev_day_sales,
       (total_sales - prev_day_sales)::DECIMAL(20, 2) AS sales_change,
       avg(total_sales) OVER (by_day ROWS 6 PRECEDING) AS sales_7day_avg,
       avg(total_sales) OVER (by_day ROWS 29 PRECEDING) AS sales_30day_avg
FROM days WINDOW by_day AS (ORDER BY date_key)
