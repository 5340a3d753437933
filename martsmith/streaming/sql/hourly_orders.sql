-- Orders per UTC hour and status.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS bucket_start, order_status,
       count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS total_sales,
       count(*) FILTER (total_amount < 0) AS negative_amounts, max(created_at) AS last_created_at
FROM mall_orders GROUP BY ALL
