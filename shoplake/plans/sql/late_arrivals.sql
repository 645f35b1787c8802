-- Events first landed more than 168 hours after they happened (DuckDB).
WITH e AS (
    SELECT event_id, page_url, event_type, user_id, product_id, session_id, created_at, order_id,
           _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced
    FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false)
), f AS (
    SELECT event_id, min(created_at) AS created_at, min(_fivetran_synced) AS first_synced
    FROM e GROUP BY event_id
)
SELECT event_id, created_at, first_synced,
       (epoch_us(first_synced) - epoch_us(created_at)) / 3.6e9 AS lag_hours
FROM f WHERE (epoch_us(first_synced) - epoch_us(created_at)) / 3.6e9 > 168
