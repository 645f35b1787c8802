-- Demand lines: the line fact joined to live orders that are not cancelled or returned (DuckDB).
WITH o AS (
    SELECT order_id, status, created_at AT TIME ZONE 'UTC' AS created_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), i AS (
    SELECT * FROM shop_order_items WHERE NOT coalesce(_fivetran_deleted, false)
), p AS (
    SELECT * FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)
), fact AS (
    SELECT i.order_id, i.product_id, i.quantity, p.price * i.quantity AS item_revenue_total
    FROM i JOIN p ON i.product_id = p.product_id
)
SELECT f.order_id, f.product_id, f.quantity, f.item_revenue_total,
       o.created_at AS order_date, o.status AS order_status,
       date_trunc('day', o.created_at)::TIMESTAMP AS day,
       date_trunc('week', o.created_at)::TIMESTAMP AS week,
       date_trunc('month', o.created_at)::TIMESTAMP AS month
FROM fact f JOIN o ON f.order_id = o.order_id
WHERE o.status IS NOT NULL AND o.status NOT IN ('cancelled', 'returned')
