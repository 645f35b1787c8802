-- What erasing customers deleted at the source removes from each landed table (DuckDB).
WITH gone AS (
    SELECT user_id FROM shop_users GROUP BY user_id HAVING arg_max(coalesce(_fivetran_deleted, false), _fivetran_synced)
), uses AS (
    SELECT address_id, coalesce(user_id IN (FROM gone), false) AS theirs FROM shop_users
    UNION ALL
    SELECT address_id, coalesce(user_id IN (FROM gone), false) FROM shop_orders
), places AS (
    SELECT address_id FROM uses WHERE address_id IS NOT NULL GROUP BY address_id HAVING bool_and(theirs)
), effects AS (
    SELECT 'shop_users' AS table_name, user_id IN (FROM gone) AS removed, false AS blanked FROM shop_users
    UNION ALL SELECT 'shop_addresses', address_id IN (FROM places), false FROM shop_addresses
    UNION ALL SELECT 'shop_orders', false, user_id IN (FROM gone) FROM shop_orders
    UNION ALL SELECT 'shop_events', false, user_id IN (FROM gone) FROM shop_events
)
SELECT table_name, count(*) AS rows_before, count_if(removed)::BIGINT AS rows_removed,
       count_if(blanked)::BIGINT AS rows_blanked, (count(*) - count_if(removed))::BIGINT AS rows_after
FROM effects GROUP BY table_name
