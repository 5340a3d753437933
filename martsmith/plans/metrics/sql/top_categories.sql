-- The ten category names with the highest item revenue.
-- uses: star_lines
SELECT row_number() OVER (ORDER BY sum(line_total) DESC, category_name NULLS LAST)::INT AS position, category_name,
       sum(line_total)::DECIMAL(20, 2) AS item_revenue, sum(quantity)::BIGINT AS items_sold
FROM star_lines GROUP BY category_name QUALIFY position <= 10
