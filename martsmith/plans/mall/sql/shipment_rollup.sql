-- Valid parcels per order.
-- uses: staged_shipments
SELECT order_id, count(*) AS shipment_count, min(shipped_date) AS earliest_shipped_date,
       max(actual_delivery_date) AS latest_delivery_date, avg(delivery_lead_time_days) AS avg_delivery_lead_time_days,
       bool_or(is_delivered) AS has_delivered_shipment, bool_or(is_returned) AS has_returned_shipment,
       bool_or(is_delayed IS TRUE) AS has_delayed_shipment
FROM staged_shipments WHERE is_valid_record GROUP BY ALL
