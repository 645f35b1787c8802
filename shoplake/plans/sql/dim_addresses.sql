-- Address dimension: live address rows (DuckDB).
SELECT address_id, address, zipcode, state, country
FROM shop_addresses WHERE NOT coalesce(_fivetran_deleted, false)
