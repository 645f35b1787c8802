-- Promotion dimension: live promotion rows (DuckDB).
SELECT promo_id, discount, status
FROM shop_promos WHERE NOT coalesce(_fivetran_deleted, false)
