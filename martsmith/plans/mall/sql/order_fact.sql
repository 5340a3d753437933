-- Valid orders within the calendar, with their roll-ups and the customer version of their date.
-- uses: staged_orders, payment_rollup, shipment_rollup, customer_history
SELECT order_id, order_number, order_date, o.customer_id, version_no AS customer_version, order_status,
       order_size_segment, subtotal, tax_amount, shipping_fee, total_amount, item_count, total_quantity,
       items_total, is_total_consistent, ifnull(payment_count, 0) AS payment_count,
       ifnull(total_paid_amount, 0) AS total_paid_amount, p.has_completed_payment IS TRUE AS has_completed_payment,
       p.has_failed_payment IS TRUE AS has_failed_payment, p.has_refunded_payment IS TRUE AS has_refunded_payment,
       primary_payment_method, ifnull(shipment_count, 0) AS shipment_count, earliest_shipped_date,
       latest_delivery_date, s.has_delivered_shipment IS TRUE AS has_delivered_shipment,
       s.has_returned_shipment IS TRUE AS has_returned_shipment,
       s.has_delayed_shipment IS TRUE AS has_delayed_shipment, avg_delivery_lead_time_days,
       date_diff('day', order_date, earliest_shipped_date)::INT AS order_to_shipment_lead_time_days,
       date_diff('day', order_date, latest_delivery_date)::INT AS order_to_delivery_lead_time_days,
       CASE WHEN s.has_returned_shipment THEN 'returned'
            WHEN s.has_delivered_shipment THEN if(p.has_completed_payment, 'completed', 'delivered_without_payment')
            WHEN p.has_completed_payment THEN 'paid_not_shipped'
            ELSE if(p.has_failed_payment, 'payment_failed', 'pending') END AS fulfillment_status
FROM staged_orders o LEFT JOIN payment_rollup p USING (order_id) LEFT JOIN shipment_rollup s USING (order_id)
LEFT JOIN customer_history c ON c.customer_id = o.customer_id
    AND order_date BETWEEN timezone('UTC', valid_from)::DATE AND timezone('UTC', valid_to)::DATE - 1
WHERE is_valid_record AND order_date BETWEEN '2020-01-01' AND '2030-12-30'
