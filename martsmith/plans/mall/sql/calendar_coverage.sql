-- The date dimension with each day's number of orders.
-- uses: calendar
SELECT *, (SELECT count(*) FROM mall_orders WHERE order_date = date_key) AS order_count FROM calendar
