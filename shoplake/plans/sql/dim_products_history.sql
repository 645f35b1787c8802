-- Versions of each product's name, price and stock, with the time from and until they applied (DuckDB).
WITH r AS (
    SELECT DISTINCT product_id, name, price, inventory, _fivetran_synced AT TIME ZONE 'UTC' AS since,
           NOT coalesce(_fivetran_deleted, false) AS live
    FROM shop_products
), s AS (
    SELECT *, lag(live) OVER w AS was_live,
           live AND NOT (coalesce(lag(live) OVER w, false) AND lag(name) OVER w IS NOT DISTINCT FROM name
                         AND lag(price) OVER w IS NOT DISTINCT FROM price
                         AND lag(inventory) OVER w IS NOT DISTINCT FROM inventory) AS opens
    FROM r WINDOW w AS (PARTITION BY product_id ORDER BY since)
), v AS (
    SELECT *, lead(since) OVER (PARTITION BY product_id ORDER BY since) AS ended FROM s WHERE opens OR NOT live
)
SELECT product_id, name, price, inventory, since AS valid_from, ended AS valid_to, ended IS NULL AS is_current
FROM v WHERE live
