-- First build of the order fact: every live order row stamped with the run time (DuckDB).
WITH o AS (
    SELECT * FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), clock AS (
    SELECT (CAST(max(created_at AT TIME ZONE 'UTC') AS DATE) + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS run_ts FROM o
)
SELECT order_id, user_id, address_id, promo_id, created_at AT TIME ZONE 'UTC' AS created_at, status,
       shipping_service, shipping_cost, order_cost, order_total,
       estimated_delivery_at AT TIME ZONE 'UTC' AS estimated_delivery_at,
       delivered_at AT TIME ZONE 'UTC' AS delivered_at, tracking_id,
       _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced,
       (SELECT run_ts FROM clock) AS dbt_updated_at
FROM o
