-- Live landed products (DuckDB).
SELECT product_id, price, name, inventory, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)
