-- Live orders with the sorted names of the rules each breaks (DuckDB).
WITH o AS (
    SELECT * FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), d AS (
    SELECT order_id FROM o WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
), r AS (
    SELECT o.order_id, o._fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced,
           list_sort(list_filter([
               CASE WHEN o.order_id IS NULL THEN 'null_order_id' END,
               CASE WHEN o.user_id IS NULL THEN 'null_user_id' END,
               CASE WHEN o.created_at IS NULL THEN 'null_created_at' END,
               CASE WHEN o.address_id IS NULL THEN 'null_address_id' END,
               CASE WHEN o.order_total < 0 THEN 'negative_order_total' END,
               CASE WHEN o.shipping_cost < 0 THEN 'negative_shipping_cost' END,
               CASE WHEN o.order_cost < 0 THEN 'negative_order_cost' END,
               CASE WHEN d.order_id IS NOT NULL THEN 'duplicate_order_id' END], lambda x: x IS NOT NULL)) AS reasons
    FROM o LEFT JOIN d ON o.order_id = d.order_id
)
SELECT order_id, _fivetran_synced, len(reasons) = 0 AS is_valid, reasons FROM r
