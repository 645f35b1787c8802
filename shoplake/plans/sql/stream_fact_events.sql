-- Latest live row per event (DuckDB).
SELECT event_id, user_id, product_id, session_id, event_type, page_url, order_id, created_at,
       _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1
