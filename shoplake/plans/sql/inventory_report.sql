-- Inventory report: turnover, labels, recent demand, budget attainment, forecast (DuckDB).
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
), agg AS (
    SELECT product_id,
           sum(CASE WHEN order_date >= (SELECT as_of FROM clock) - INTERVAL 90 DAY THEN quantity END) AS u90,
           sum(CASE WHEN order_date >= date_trunc('week', (SELECT as_of FROM clock)) - INTERVAL 28 DAY THEN quantity END) AS u4w,
           count(*) FILTER (WHERE month = date_trunc('month', (SELECT as_of FROM clock))) AS month_lines,
           sum(CASE WHEN month = date_trunc('month', (SELECT as_of FROM clock)) THEN quantity END) AS month_units
    FROM lines GROUP BY product_id
), t AS (
    SELECT p.product_id, p.name AS product_name, p.price AS unit_price, p.inventory AS current_stock,
           p.inventory * p.price AS inventory_value,
           coalesce(a.u90, 0)::BIGINT AS units_sold_90days,
           CASE WHEN p.inventory > 0 THEN coalesce(a.u90, 0) / p.inventory END AS inventory_turnover_ratio,
           CASE WHEN coalesce(a.u90, 0) > 0 THEN p.inventory * 90 / a.u90 END AS days_of_inventory_remaining,
           a.u4w, a.month_lines, a.month_units
    FROM p LEFT JOIN agg a ON p.product_id = a.product_id
), labelled AS (
    SELECT product_id, product_name, unit_price, current_stock, inventory_value, units_sold_90days,
           inventory_turnover_ratio, days_of_inventory_remaining,
           CASE WHEN inventory_turnover_ratio > 0.5 THEN 'Alto movimiento'
                WHEN inventory_turnover_ratio BETWEEN 0.1 AND 0.5 THEN 'Movimiento medio'
                WHEN inventory_turnover_ratio < 0.1 THEN 'Bajo movimiento'
                ELSE 'Sin ventas recientes' END AS product_velocity,
           CASE WHEN days_of_inventory_remaining < 15 THEN 'CRÍTICO - Reordenar inmediatamente'
                WHEN days_of_inventory_remaining < 30 THEN 'ALERTA - Nivel bajo de inventario'
                WHEN days_of_inventory_remaining > 120 THEN 'EXCESO - Considerar promoción'
                ELSE 'Normal' END AS inventory_status,
           (CASE WHEN days_of_inventory_remaining < 30 THEN greatest(30 - current_stock, 0) ELSE 0 END)::BIGINT
               AS recommended_reorder_qty,
           u4w, month_lines, month_units
    FROM t
), bud AS (
    SELECT l.product_id, b.quantity AS current_month_target, l.month_units AS current_month_actual
    FROM (SELECT DISTINCT product_id, month_lines, month_units FROM labelled) l
    JOIN shop_budget b ON b.product_id = l.product_id
    WHERE l.month_lines > 0 AND b.quantity IS NOT NULL
      AND b.month = CAST(date_trunc('month', (SELECT as_of FROM clock)) AS DATE)
)
SELECT r.product_id, product_name, unit_price, current_stock, inventory_value, units_sold_90days,
       inventory_turnover_ratio, days_of_inventory_remaining, product_velocity, inventory_status,
       recommended_reorder_qty, u4w::BIGINT AS units_sold_last_4weeks,
       bud.current_month_target, bud.current_month_actual::BIGINT AS current_month_actual,
       CASE WHEN bud.current_month_target > 0
            THEN bud.current_month_actual / bud.current_month_target * 100 END AS current_month_target_pct,
       (CASE WHEN units_sold_90days > 0 THEN round(units_sold_90days / 3) ELSE 0 END)::BIGINT
           AS next_month_sales_forecast,
       units_sold_90days * unit_price AS revenue_last_90days,
       units_sold_90days * unit_price / 90 * 30 AS projected_monthly_revenue,
       (SELECT run_ts FROM clock) AS report_generated_at
FROM labelled r LEFT JOIN bud ON r.product_id = bud.product_id
