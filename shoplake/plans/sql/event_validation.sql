-- Live events with the sorted names of the rules each breaks (DuckDB).
WITH e AS (
    SELECT * FROM shop_events WHERE NOT coalesce(_fivetran_deleted, false)
), d AS (
    SELECT event_id FROM e WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
), r AS (
    SELECT e.event_id, e._fivetran_synced AT TIME ZONE 'UTC' AS _fivetran_synced,
           list_sort(list_filter([
               CASE WHEN e.event_id IS NULL THEN 'null_event_id' END,
               CASE WHEN e.event_type IS NULL THEN 'null_event_type' END,
               CASE WHEN e.session_id IS NULL THEN 'null_session_id' END,
               CASE WHEN e.created_at IS NULL THEN 'null_created_at' END,
               CASE WHEN e.event_type IS NOT NULL
                     AND e.event_type NOT IN ('page_view', 'add_to_cart', 'checkout', 'purchase')
                    THEN 'unknown_event_type' END,
               CASE WHEN d.event_id IS NOT NULL THEN 'duplicate_event_id' END], lambda x: x IS NOT NULL)) AS reasons
    FROM e LEFT JOIN d ON e.event_id = d.event_id
)
SELECT event_id, _fivetran_synced, len(reasons) = 0 AS is_valid, reasons FROM r
