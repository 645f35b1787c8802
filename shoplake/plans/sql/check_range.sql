-- Staged rows below zero in a numeric column, one row per failing test (DuckDB).
WITH o AS (SELECT order_id, user_id, created_at, address_id, order_total, shipping_cost, order_cost,
                     _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
              FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)),
u AS (SELECT user_id, email, created_at, total_orders, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
      FROM shop_users WHERE NOT coalesce(_fivetran_deleted, false)),
p AS (SELECT product_id, name, price, inventory, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
      FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)),
e AS (SELECT event_id, event_type, session_id, created_at, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
      FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false))
SELECT 'orders' AS model, 'order_total' AS column_name, order_id AS key_value, CAST(order_total AS DOUBLE) AS value, _fivetran_synced FROM o WHERE order_total < 0
UNION ALL
SELECT 'orders' AS model, 'shipping_cost' AS column_name, order_id AS key_value, CAST(shipping_cost AS DOUBLE) AS value, _fivetran_synced FROM o WHERE shipping_cost < 0
UNION ALL
SELECT 'orders' AS model, 'order_cost' AS column_name, order_id AS key_value, CAST(order_cost AS DOUBLE) AS value, _fivetran_synced FROM o WHERE order_cost < 0
UNION ALL
SELECT 'users' AS model, 'total_orders' AS column_name, user_id AS key_value, CAST(total_orders AS DOUBLE) AS value, _fivetran_synced FROM u WHERE total_orders < 0
UNION ALL
SELECT 'products' AS model, 'price' AS column_name, product_id AS key_value, CAST(price AS DOUBLE) AS value, _fivetran_synced FROM p WHERE price < 0
UNION ALL
SELECT 'products' AS model, 'inventory' AS column_name, product_id AS key_value, CAST(inventory AS DOUBLE) AS value, _fivetran_synced FROM p WHERE inventory < 0
