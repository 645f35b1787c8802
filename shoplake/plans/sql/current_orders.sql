-- Latest row per order over all rows; kept only when that row is live (DuckDB).
WITH latest AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1
)
SELECT order_id, shipping_service, shipping_cost, address_id,
       created_at AT TIME ZONE 'UTC' AS created_at, promo_id,
       estimated_delivery_at AT TIME ZONE 'UTC' AS estimated_delivery_at, order_cost, user_id,
       order_total, delivered_at AT TIME ZONE 'UTC' AS delivered_at, tracking_id, status,
       _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
FROM latest WHERE NOT coalesce(_fivetran_deleted, false)
