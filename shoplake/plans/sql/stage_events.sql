-- Every live clickstream event (DuckDB).
SELECT event_id, page_url, event_type, user_id, product_id, session_id, created_at, order_id,
       _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false)
