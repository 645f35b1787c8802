-- Customers and money per RFM segment (DuckDB); same rules as the customer report.
WITH o AS (
    SELECT order_id, user_id, order_total, created_at AT TIME ZONE 'UTC' AS created_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), clock AS (
    SELECT CAST(max(created_at) AS DATE) AS as_of FROM o
), g AS (
    SELECT DISTINCT user_id, email, first_name, last_name
    FROM shop_users WHERE NOT coalesce(_fivetran_deleted, false)
), rfm AS (
    SELECT user_id,
           (SELECT as_of FROM clock) - CAST(max(created_at) AS DATE) AS r,
           count(DISTINCT order_id) AS f, sum(order_total) AS m
    FROM o WHERE user_id IS NOT NULL GROUP BY user_id
), seg AS (
    SELECT CASE
               WHEN r <= 30 AND f >= 3 AND m >= 300 THEN 'Champions'
               WHEN r <= 90 AND f >= 2 THEN 'Loyal Customers'
               WHEN r > 90 AND f >= 1 THEN 'At Risk'
               WHEN r <= 30 AND f = 1 THEN 'New Customers'
               ELSE 'Inactive'
           END AS customer_segment, m
    FROM g LEFT JOIN rfm USING (user_id)
)
SELECT customer_segment, count(*)::BIGINT AS customers, sum(m) AS monetary_value
FROM seg GROUP BY customer_segment
