-- Views and hours from a customer's first look at a product to ordering it (DuckDB).
WITH o AS (
    SELECT order_id, user_id, created_at AT TIME ZONE 'UTC' AS bought_at FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1
), i AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE NOT coalesce(_fivetran_deleted, false)
), e AS (
    SELECT * FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1
), buy AS (
    SELECT order_id, product_id, user_id, bought_at FROM o JOIN i USING (order_id) WHERE user_id IS NOT NULL AND bought_at IS NOT NULL
), since AS (
    SELECT b.*, (SELECT max(a.bought_at) FROM buy a WHERE a.user_id = b.user_id AND a.product_id = b.product_id AND a.bought_at < b.bought_at) AS last_at
    FROM buy b
), looks AS (
    SELECT s.order_id, s.product_id, s.bought_at, count(e.event_id) AS views, min(e.created_at) AS first_view
    FROM since s LEFT JOIN e ON e.event_type = 'page_view' AND e.user_id = s.user_id AND e.product_id = s.product_id
         AND e.created_at <= s.bought_at AND (s.last_at IS NULL OR e.created_at > s.last_at)
    GROUP BY ALL
)
SELECT product_id, count(*) AS purchases, count_if(views > 0)::BIGINT AS viewed_purchases,
       avg(views) FILTER (views > 0) AS views_per_purchase,
       median((epoch_us(bought_at) - epoch_us(first_view)) / 3.6e9) FILTER (views > 0) AS median_hours
FROM looks GROUP BY product_id
