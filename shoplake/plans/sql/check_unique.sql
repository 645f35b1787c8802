-- Staged key values on two or more rows (DuckDB).
WITH o AS (SELECT order_id, user_id, created_at, address_id, order_total, shipping_cost, order_cost,
                     _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
              FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)),
u AS (SELECT user_id, email, created_at, total_orders, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
      FROM shop_users WHERE NOT coalesce(_fivetran_deleted, false)),
p AS (SELECT product_id, name, price, inventory, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
      FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)),
e AS (SELECT event_id, event_type, session_id, created_at, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
      FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false))
SELECT 'orders' AS model, order_id AS value, count(*)::BIGINT AS n_records FROM o WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'users', user_id, count(*)::BIGINT FROM u WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'products', product_id, count(*)::BIGINT FROM p WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'events', event_id, count(*)::BIGINT FROM e WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
