-- The orders created from 02:00 up to 07:00 UTC. The percentage is rounded in whole numbers.
SELECT count(*) FILTER (at_night) AS night_order_count,
       ifnull(sum(total_amount) FILTER (at_night), 0)::DECIMAL(20, 2) AS night_total_sales,
       count(*) AS total_order_count,
       ((20000 * night_order_count + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(5, 2)
           AS night_order_percentage,
       if(10 * night_order_count > count(*), 'ANOMALY_DETECTED', 'NORMAL') AS anomaly_status
FROM (SELECT *, hour(timezone('UTC', created_at)) IN (2, 3, 4, 5, 6) AS at_night FROM mall_orders)
