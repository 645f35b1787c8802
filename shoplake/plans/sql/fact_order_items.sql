-- First build of the line fact: live lines priced at each live product row (DuckDB).
WITH i AS (
    SELECT * FROM shop_order_items WHERE NOT coalesce(_fivetran_deleted, false)
), p AS (
    SELECT * FROM shop_products WHERE NOT coalesce(_fivetran_deleted, false)
)
SELECT i.order_id, i.product_id, i.quantity, p.price * i.quantity AS item_revenue_total
FROM i JOIN p ON i.product_id = p.product_id
