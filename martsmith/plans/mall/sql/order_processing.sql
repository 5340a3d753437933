-- The order fact for operations, with the customer's location at the time.
-- uses: order_fact, customer_history, calendar
SELECT order_id, order_date, o.customer_id, customer_name, region AS customer_region,
       prefecture AS customer_prefecture, year, month, weekday_flag, order_status, fulfillment_status, total_amount,
       total_paid_amount, payment_count, shipment_count, order_to_shipment_lead_time_days,
       order_to_delivery_lead_time_days,
       CASE WHEN took IS NULL THEN 'not_delivered' WHEN took <= 3 THEN 'fast' WHEN took <= 7 THEN 'standard'
            WHEN took <= 14 THEN 'slow' ELSE 'very_slow' END AS delivery_speed_category,
       has_returned_shipment OR has_delayed_shipment OR has_failed_payment AS has_operational_issue
FROM (SELECT *, order_to_delivery_lead_time_days AS took FROM order_fact) o
JOIN calendar ON date_key = order_date
LEFT JOIN customer_history c ON c.customer_id = o.customer_id AND version_no = customer_version
