-- Orders and revenue of the last campaign seen within 30 days before each purchase (DuckDB).
WITH e AS (
    SELECT *, nullif(regexp_extract(regexp_extract(page_url, '^[^?]*\?([^#]*)', 1),
                                    '(?:^|&)utm_campaign(?:=([^&]*))?(?:&|$)', 1), '') AS campaign
    FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1
), o AS (
    SELECT order_id, order_total FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1
), p AS (
    SELECT e.*, order_total FROM e JOIN o USING (order_id) WHERE event_type = 'purchase' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at, event_id) = 1
), credited AS (
    SELECT p.order_id, any_value(p.order_total) AS order_total, any_value(p.created_at) AS bought_at,
           arg_min(v.campaign, row(epoch_us(p.created_at) - epoch_us(v.created_at), v.event_id)) AS campaign
    FROM p LEFT JOIN e v ON v.campaign IS NOT NULL AND v.created_at BETWEEN p.created_at - INTERVAL 720 HOUR AND p.created_at
        AND (v.event_id = p.event_id OR v.user_id = p.user_id OR (p.user_id IS NULL AND v.session_id = p.session_id))
    GROUP BY p.order_id
)
SELECT campaign, date_trunc('month', bought_at)::TIMESTAMP AS month, count(*) AS orders,
       coalesce(sum(order_total), 0) AS revenue
FROM credited GROUP BY 1, 2
