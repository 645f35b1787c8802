-- One row per browsing session (DuckDB).
WITH e AS (
    SELECT event_id, page_url, event_type, user_id, product_id, session_id, created_at, order_id,
           _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
    FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false)
)
SELECT session_id, min(user_id) AS user_id, min(created_at) AS session_start,
       max(created_at) AS session_end,
       epoch_us(max(created_at)) / 1e6 - epoch_us(min(created_at)) / 1e6 AS duration_seconds,
       count(DISTINCT event_id)::BIGINT AS events,
       count(DISTINCT CASE WHEN event_type = 'page_view' THEN event_id END)::BIGINT AS page_views,
       count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN event_id END)::BIGINT AS add_to_carts,
       count(DISTINCT CASE WHEN event_type = 'checkout' THEN event_id END)::BIGINT AS checkouts,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END)::BIGINT AS purchases,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN event_id END) > 0 AS converted
FROM e GROUP BY session_id
