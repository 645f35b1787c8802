-- Ten best-selling products per month over current lines of demand orders (DuckDB).
WITH i AS (
    SELECT order_id, product_id, quantity
    FROM shop_order_items WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _fivetran_synced DESC) = 1
), o AS (
    SELECT order_id, status, created_at AT TIME ZONE 'UTC' AS created_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1
), p AS (
    SELECT date_trunc('month', o.created_at)::TIMESTAMP AS month, i.product_id,
           coalesce(sum(i.quantity), 0)::BIGINT AS units_sold,
           count(DISTINCT i.order_id)::BIGINT AS order_count
    FROM i JOIN o USING (order_id)
    WHERE o.status IS NOT NULL AND o.status NOT IN ('cancelled', 'returned')
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY units_sold DESC, product_id) AS INTEGER) AS rank
    FROM p
)
SELECT month, rank, product_id, units_sold, order_count FROM r WHERE rank <= 10
