-- Monthly sales trend over every live order row (DuckDB).
WITH o AS (
    SELECT order_id, user_id, order_total,
           created_at AT TIME ZONE 'UTC' AS created_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), clock AS (
    SELECT (CAST(max(created_at) AS DATE) + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS run_ts FROM o
), m AS (
    SELECT date_trunc('month', created_at)::TIMESTAMP AS month,
           count(DISTINCT order_id)::BIGINT AS order_count,
           count(DISTINCT user_id)::BIGINT AS unique_customers,
           sum(order_total) AS total_sales
    FROM o GROUP BY 1
)
SELECT 'monthly_trends' AS report_type, month, order_count, unique_customers, total_sales,
       CASE WHEN unique_customers > 0 THEN total_sales / unique_customers END AS revenue_per_customer,
       (SELECT run_ts FROM clock) AS dbt_updated_at
FROM m
