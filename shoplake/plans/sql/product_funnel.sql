-- Per product: views, cart adds, viewers and cart rate (DuckDB).
WITH e AS (
    SELECT event_id, page_url, event_type, user_id, product_id, session_id, created_at, order_id,
           _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
    FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false)
), p AS (
    SELECT product_id,
           count(DISTINCT CASE WHEN event_type = 'page_view' THEN event_id END) AS views,
           count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN event_id END) AS carts,
           count(DISTINCT CASE WHEN event_type = 'page_view' THEN user_id END) AS viewers
    FROM e WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, views::BIGINT AS views, carts::BIGINT AS carts, viewers::BIGINT AS viewers,
       CASE WHEN views > 0 THEN carts / views END AS cart_rate
FROM p
