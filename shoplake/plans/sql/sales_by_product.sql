-- Product sales: the line fact joined again to every live product row (DuckDB).
WITH o AS (
    SELECT created_at AT TIME ZONE 'UTC' AS created_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), clock AS (
    SELECT (CAST(max(created_at) AS DATE) + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS run_ts FROM o
), i AS (
    SELECT * FROM shop_order_items WHERE NOT coalesce(_fivetran_deleted, false)
), p AS (
    SELECT * FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)
), fact AS (
    SELECT i.order_id, i.product_id, i.quantity, p.price * i.quantity AS item_revenue_total
    FROM i JOIN p ON i.product_id = p.product_id
)
SELECT 'product_sales' AS report_type, f.product_id, p.name AS product_name,
       count(DISTINCT f.order_id)::BIGINT AS order_count,
       sum(f.quantity)::BIGINT AS units_sold,
       sum(p.price * f.quantity) AS total_sales,
       avg(f.quantity) AS avg_qty_per_order,
       (SELECT run_ts FROM clock) AS dbt_updated_at
FROM fact f JOIN p ON f.product_id = p.product_id
GROUP BY f.product_id, p.name
