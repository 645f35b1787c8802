-- First load of the staged orders: every live order row (DuckDB).
SELECT order_id, shipping_service, shipping_cost, address_id,
       created_at AT TIME ZONE 'UTC' AS created_at, promo_id,
       estimated_delivery_at AT TIME ZONE 'UTC' AS estimated_delivery_at, order_cost, user_id,
       order_total, delivered_at AT TIME ZONE 'UTC' AS delivered_at, tracking_id, status,
       _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
