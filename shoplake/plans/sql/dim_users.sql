-- User dimension: live user rows (DuckDB).
SELECT user_id, email, first_name, last_name, phone_number,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at,
       total_orders, address_id
FROM shop_users WHERE NOT coalesce(_fivetran_deleted, false)
