-- Staged rows with NULL in a required column, one row per failing test (DuckDB).
WITH o AS (SELECT order_id, user_id, created_at, address_id, order_total, shipping_cost, order_cost,
                     _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
              FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)),
u AS (SELECT user_id, email, created_at, total_orders, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
      FROM shop_users WHERE NOT coalesce(_fivetran_deleted, false)),
p AS (SELECT product_id, name, price, inventory, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
      FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)),
e AS (SELECT event_id, event_type, session_id, created_at, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
      FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false))
SELECT 'orders' AS model, 'order_id' AS column_name, order_id AS key_value, _fivetran_synced FROM o WHERE order_id IS NULL
UNION ALL
SELECT 'orders' AS model, 'user_id' AS column_name, order_id AS key_value, _fivetran_synced FROM o WHERE user_id IS NULL
UNION ALL
SELECT 'orders' AS model, 'created_at' AS column_name, order_id AS key_value, _fivetran_synced FROM o WHERE created_at IS NULL
UNION ALL
SELECT 'orders' AS model, 'address_id' AS column_name, order_id AS key_value, _fivetran_synced FROM o WHERE address_id IS NULL
UNION ALL
SELECT 'users' AS model, 'user_id' AS column_name, user_id AS key_value, _fivetran_synced FROM u WHERE user_id IS NULL
UNION ALL
SELECT 'users' AS model, 'email' AS column_name, user_id AS key_value, _fivetran_synced FROM u WHERE email IS NULL
UNION ALL
SELECT 'users' AS model, 'created_at' AS column_name, user_id AS key_value, _fivetran_synced FROM u WHERE created_at IS NULL
UNION ALL
SELECT 'products' AS model, 'product_id' AS column_name, product_id AS key_value, _fivetran_synced FROM p WHERE product_id IS NULL
UNION ALL
SELECT 'products' AS model, 'name' AS column_name, product_id AS key_value, _fivetran_synced FROM p WHERE name IS NULL
UNION ALL
SELECT 'products' AS model, 'price' AS column_name, product_id AS key_value, _fivetran_synced FROM p WHERE price IS NULL
UNION ALL
SELECT 'products' AS model, 'inventory' AS column_name, product_id AS key_value, _fivetran_synced FROM p WHERE inventory IS NULL
UNION ALL
SELECT 'events' AS model, 'event_id' AS column_name, event_id AS key_value, _fivetran_synced FROM e WHERE event_id IS NULL
UNION ALL
SELECT 'events' AS model, 'event_type' AS column_name, event_id AS key_value, _fivetran_synced FROM e WHERE event_type IS NULL
UNION ALL
SELECT 'events' AS model, 'session_id' AS column_name, event_id AS key_value, _fivetran_synced FROM e WHERE session_id IS NULL
UNION ALL
SELECT 'events' AS model, 'created_at' AS column_name, event_id AS key_value, _fivetran_synced FROM e WHERE created_at IS NULL
