-- Live landed addresses with UTC wall-time sync (DuckDB).
SELECT address_id, zipcode, country, address, state, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
FROM shop_addresses WHERE NOT coalesce(_fivetran_deleted, false)
