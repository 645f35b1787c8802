-- First build of the event fact: every live event stamped with the run time (DuckDB).
WITH clock AS (
    SELECT (CAST(max(created_at AT TIME ZONE 'UTC') AS DATE) + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS run_ts
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
)
SELECT event_id, user_id, product_id, session_id, event_type, page_url, order_id, created_at,
       _fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced, (SELECT run_ts FROM clock) AS dbt_updated_at
FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false)
