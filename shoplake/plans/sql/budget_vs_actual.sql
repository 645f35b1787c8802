-- Monthly units against the budget sheet's target where both exist (DuckDB).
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
), monthly AS (
    SELECT product_id, month, sum(quantity) AS units_sold
    FROM lines WHERE month >= date_trunc('month', (SELECT as_of FROM clock)) - INTERVAL 12 MONTH
    GROUP BY product_id, month
)
SELECT m.product_id, m.month::TIMESTAMP AS sales_month, b.month AS budget_month,
       m.units_sold::BIGINT AS actual_units_sold, b.quantity AS target_units,
       (m.units_sold - b.quantity)::BIGINT AS units_variance,
       CASE WHEN b.quantity > 0 THEN m.units_sold / b.quantity * 100 END AS budget_achievement_pct
FROM monthly m JOIN shop_budget b ON m.product_id = b.product_id AND CAST(m.month AS DATE) = b.month
WHERE b.quantity IS NOT NULL
