-- Units per product and day over the last 90 days (DuckDB).
WITH o AS (
    SELECT order_id, status, created_at AT TIME ZONE 'UTC' AS created_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), clock AS (
    SELECT CAST(max(created_at) AS DATE) AS as_of,
           (CAST(max(created_at) AS DATE) + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS run_ts FROM o
), i AS (
    SELECT * FROM shop_order_items WHERE NOT coalesce(_fivetran_deleted, false)
), p AS (
    SELECT * FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)
), lines AS (
    SELECT i.order_id, i.product_id, i.quantity, o.created_at AS order_date,
           date_trunc('day', o.created_at) AS day, date_trunc('week', o.created_at) AS week,
           date_trunc('month', o.created_at) AS month
    FROM i JOIN p ON i.product_id = p.product_id JOIN o ON i.order_id = o.order_id
    WHERE o.status IS NOT NULL AND o.status NOT IN ('cancelled', 'returned')
)
SELECT product_id, day::TIMESTAMP AS day, sum(quantity)::BIGINT AS units_sold
FROM lines WHERE day >= (SELECT as_of FROM clock) - INTERVAL 90 DAY
GROUP BY product_id, day
