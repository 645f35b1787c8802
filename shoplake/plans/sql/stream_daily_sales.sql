-- Daily sales measures over every live order row (DuckDB).
WITH o AS (
    SELECT order_id, user_id, order_total, shipping_cost, created_at AT TIME ZONE 'UTC' AS created_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
)
SELECT date_trunc('day', created_at)::TIMESTAMP AS date_period,
       count(DISTINCT order_id)::BIGINT AS order_count,
       count(DISTINCT user_id)::BIGINT AS unique_customers,
       sum(order_total) AS total_sales, sum(shipping_cost) AS total_shipping,
       avg(order_total) AS avg_order_value
FROM o GROUP BY 1
