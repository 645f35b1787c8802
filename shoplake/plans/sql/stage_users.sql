-- Live landed users with UTC wall-time timestamps (DuckDB).
SELECT user_id, updated_at AT TIME ZONE 'UTC' AS updated_at, address_id, last_name,
       created_at AT TIME ZONE 'UTC' AS created_at, phone_number, total_orders, first_name, email,
       _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
FROM shop_users WHERE NOT coalesce(_fivetran_deleted, false)
