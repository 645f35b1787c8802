-- Stock, 90-day sales and days of cover per product category (DuckDB).
WITH o AS (
    SELECT order_id, status, created_at AT TIME ZONE 'UTC' AS created_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1
), clock AS (
    SELECT max(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS as_of
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), i AS (
    SELECT order_id, product_id, quantity FROM shop_order_items WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _fivetran_synced DESC) = 1
), p AS (
    SELECT * FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _fivetran_synced DESC) = 1
), d AS (
    SELECT product_id, supplier_id, nullif(lower(trim(category, E' \t\r\n')), '') AS category
    FROM shop_product_details WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _fivetran_synced DESC) = 1
), s AS (
    SELECT product_id, sum(quantity) AS units FROM i JOIN o USING (order_id), clock
    WHERE o.created_at >= as_of - 90 AND status NOT IN ('cancelled', 'returned') GROUP BY 1
)
SELECT category, count(*) AS products, count(DISTINCT supplier_id) AS suppliers,
       coalesce(sum(inventory), 0)::BIGINT AS stock_units, coalesce(sum(inventory * price), 0) AS stock_value,
       coalesce(sum(units), 0)::BIGINT AS units_sold_90days, coalesce(sum(units * price), 0) AS revenue_90days,
       CASE WHEN sum(units) > 0 THEN coalesce(sum(inventory), 0) * 90.0::DOUBLE / sum(units) END AS days_of_inventory_remaining
FROM p LEFT JOIN d USING (product_id) LEFT JOIN s USING (product_id) GROUP BY 1
