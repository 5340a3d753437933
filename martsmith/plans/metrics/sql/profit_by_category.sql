-- Profit and revenue of the first 500 category names.
-- uses: product_profit
SELECT row_number() OVER (ORDER BY category_name NULLS LAST)::INT AS position, category_name,
       sum(total_profit)::DECIMAL(20, 2) AS total_profit, sum(total_revenue)::DECIMAL(20, 2) AS total_revenue
FROM product_profit GROUP BY category_name QUALIFY position <= 500
