-- Staged orders new or changed against the order fact as it stood 30 days before as_of (DuckDB).
WITH o AS (
    SELECT order_id, shipping_service, shipping_cost, address_id,
           created_at AT TIME ZONE 'UTC' AS created_at, promo_id,
           estimated_delivery_at AT TIME ZONE 'UTC' AS estimated_delivery_at, order_cost, user_id,
           order_total, delivered_at AT TIME ZONE 'UTC' AS delivered_at, tracking_id, status,
           _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), f AS (
    SELECT * FROM o WHERE _fivetran_synced < (SELECT CAST(max(created_at) AS DATE) FROM o) - INTERVAL 30 DAY
), m AS (
    SELECT max(created_at) AS c, coalesce(max(delivered_at), TIMESTAMP '1900-01-01') AS d FROM f
)
SELECT o.* FROM o
WHERE created_at > (SELECT c FROM m)
   OR delivered_at > (SELECT d FROM m)
   OR EXISTS (SELECT 1 FROM f WHERE f.order_id = o.order_id AND f.status <> o.status)
