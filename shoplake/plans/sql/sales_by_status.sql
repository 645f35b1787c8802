-- Order status report over orders with a delivery time (DuckDB).
WITH o AS (
    SELECT status, order_total,
           created_at AT TIME ZONE 'UTC' AS created_at,
           delivered_at AT TIME ZONE 'UTC' AS delivered_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), clock AS (
    SELECT (CAST(max(created_at) AS DATE) + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS run_ts FROM o
)
SELECT 'order_status' AS report_type, status,
       count(*)::BIGINT AS order_count,
       sum(order_total) AS total_sales,
       avg(CAST(delivered_at AS DATE) - CAST(created_at AS DATE)) AS avg_delivery_days,
       (SELECT run_ts FROM clock) AS dbt_updated_at
FROM o
WHERE delivered_at IS NOT NULL
GROUP BY status
