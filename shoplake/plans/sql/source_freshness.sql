-- Age of the newest budget load against 24 h / 48 h limits (DuckDB).
WITH o AS (
    SELECT created_at AT TIME ZONE 'UTC' AS created_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), clock AS (
    SELECT (CAST(max(created_at) AS DATE) + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS run_ts FROM o
), b AS (
    SELECT max(_fivetran_synced) AS newest FROM shop_budget
), a AS (
    SELECT newest AT TIME ZONE 'UTC' AS max_loaded_at,
           (epoch_us((SELECT run_ts FROM clock)) - epoch_us(newest)) / 3.6e9 AS age_hours
    FROM b
)
SELECT max_loaded_at, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error'
            WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM a
