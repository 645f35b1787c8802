-- Live landed promotion codes (DuckDB).
SELECT promo_id, discount, status, _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
FROM shop_promos WHERE NOT coalesce(_fivetran_deleted, false)
