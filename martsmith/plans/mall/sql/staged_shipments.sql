-- Parcels with their lead time and flags.
SELECT * EXCLUDE (created_at, updated_at, tracking_details),
       shipment_status = 'delivered' AS is_delivered, shipment_status = 'returned' AS is_returned,
       date_diff('day', shipped_date, actual_delivery_date)::INT AS delivery_lead_time_days,
       estimated_delivery_date < actual_delivery_date AS is_delayed,
       (is_delivered AND actual_delivery_date IS NULL OR delivery_lead_time_days < 0) IS NOT TRUE AS is_valid_record
FROM mall_shipments
