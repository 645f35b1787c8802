-- Monthly sales per category, by the price and category of the time of order (DuckDB).
WITH o AS (
    SELECT order_id, created_at FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1
), i AS (
    SELECT order_id, product_id, quantity FROM shop_order_items WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _fivetran_synced DESC) = 1
), p AS (
    SELECT DISTINCT product_id, price, _fivetran_synced AS landed FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)
), d AS (
    SELECT DISTINCT product_id, nullif(lower(trim(category, E' \t\r\n')), '') AS category, _fivetran_synced AS landed
    FROM shop_product_details WHERE NOT coalesce(_fivetran_deleted, false)
), line AS (
    SELECT i.product_id, i.quantity, o.created_at, date_trunc('month', o.created_at AT TIME ZONE 'UTC') AS month,
           row_number() OVER () AS line
    FROM i JOIN o USING (order_id) WHERE o.created_at IS NOT NULL
), priced AS (
    SELECT l.*, p.price FROM line l JOIN p USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY p.landed <= created_at DESC,
                               CASE WHEN p.landed <= created_at THEN -epoch_us(p.landed) ELSE epoch_us(p.landed) END) = 1
), named AS (
    SELECT l.*, d.category FROM priced l LEFT JOIN d USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY d.landed <= created_at DESC,
                               CASE WHEN d.landed <= created_at THEN -epoch_us(d.landed) ELSE epoch_us(d.landed) END) = 1
), latest AS (
    SELECT product_id, arg_max(coalesce(category, ''), landed) AS category FROM d GROUP BY product_id
), both_ways AS (
    SELECT category, month, quantity AS units, quantity * price AS revenue, 0 AS moved FROM named
    UNION ALL
    SELECT nullif(latest.category, ''), month, 0, 0, quantity FROM named LEFT JOIN latest USING (product_id)
)
SELECT category, month, coalesce(sum(units), 0)::BIGINT AS units_sold, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       coalesce(sum(moved), 0)::BIGINT AS units_by_latest_category
FROM both_ways GROUP BY category, month
