-- Product dimension: live product rows (DuckDB).
SELECT product_id, name, price, inventory
FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)
