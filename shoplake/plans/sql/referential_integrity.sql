-- Orphan child rows and values per relation of the landed tables (DuckDB).
SELECT 'orders' AS child_table, 'user_id' AS child_column, 'users' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.user_id)::BIGINT AS orphan_values
FROM shop_orders c
WHERE c.user_id IS NOT NULL AND NOT coalesce(c._fivetran_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM shop_users p WHERE p.user_id = c.user_id AND NOT coalesce(p._fivetran_deleted, false))
UNION ALL
SELECT 'orders' AS child_table, 'address_id' AS child_column, 'addresses' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.address_id)::BIGINT AS orphan_values
FROM shop_orders c
WHERE c.address_id IS NOT NULL AND NOT coalesce(c._fivetran_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM shop_addresses p WHERE p.address_id = c.address_id AND NOT coalesce(p._fivetran_deleted, false))
UNION ALL
SELECT 'orders' AS child_table, 'promo_id' AS child_column, 'promos' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.promo_id)::BIGINT AS orphan_values
FROM shop_orders c
WHERE c.promo_id IS NOT NULL AND NOT coalesce(c._fivetran_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM shop_promos p WHERE p.promo_id = c.promo_id AND NOT coalesce(p._fivetran_deleted, false))
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS child_column, 'orders' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.order_id)::BIGINT AS orphan_values
FROM shop_order_items c
WHERE c.order_id IS NOT NULL AND NOT coalesce(c._fivetran_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id AND NOT coalesce(p._fivetran_deleted, false))
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS child_column, 'products' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.product_id)::BIGINT AS orphan_values
FROM shop_order_items c
WHERE c.product_id IS NOT NULL AND NOT coalesce(c._fivetran_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id AND NOT coalesce(p._fivetran_deleted, false))
UNION ALL
SELECT 'events' AS child_table, 'user_id' AS child_column, 'users' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.user_id)::BIGINT AS orphan_values
FROM shop_events c
WHERE c.user_id IS NOT NULL AND NOT coalesce(c._fivetran_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM shop_users p WHERE p.user_id = c.user_id AND NOT coalesce(p._fivetran_deleted, false))
UNION ALL
SELECT 'events' AS child_table, 'product_id' AS child_column, 'products' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.product_id)::BIGINT AS orphan_values
FROM shop_events c
WHERE c.product_id IS NOT NULL AND NOT coalesce(c._fivetran_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id AND NOT coalesce(p._fivetran_deleted, false))
UNION ALL
SELECT 'events' AS child_table, 'order_id' AS child_column, 'orders' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.order_id)::BIGINT AS orphan_values
FROM shop_events c
WHERE c.order_id IS NOT NULL AND NOT coalesce(c._fivetran_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id AND NOT coalesce(p._fivetran_deleted, false))
UNION ALL
SELECT 'users' AS child_table, 'address_id' AS child_column, 'addresses' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.address_id)::BIGINT AS orphan_values
FROM shop_users c
WHERE c.address_id IS NOT NULL AND NOT coalesce(c._fivetran_deleted, false)
  AND NOT EXISTS (SELECT 1 FROM shop_addresses p WHERE p.address_id = c.address_id AND NOT coalesce(p._fivetran_deleted, false))
UNION ALL
SELECT 'budget' AS child_table, 'product_id' AS child_column, 'products' AS parent_table,
       count(*)::BIGINT AS orphan_rows, count(DISTINCT c.product_id)::BIGINT AS orphan_values
FROM shop_budget c
WHERE c.product_id IS NOT NULL 
  AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = c.product_id AND NOT coalesce(p._fivetran_deleted, false))
