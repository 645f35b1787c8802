-- First load of the staged order lines: every live line row (DuckDB).
SELECT order_id, product_id, quantity, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
FROM shop_order_items WHERE NOT coalesce(_fivetran_deleted, false)
