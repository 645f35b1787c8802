-- Orders and sales of each month as known at its end and as known now (DuckDB).
WITH r AS (
    SELECT DISTINCT ON (order_id, _fivetran_synced) order_id, order_total, coalesce(_fivetran_deleted, false) AS gone,
           _fivetran_synced AT TIME ZONE 'UTC' AS synced,
           date_trunc('month', created_at AT TIME ZONE 'UTC')::TIMESTAMP AS month
    FROM shop_orders
), months AS (SELECT DISTINCT month FROM r WHERE month IS NOT NULL),
close_book AS (
    SELECT m.month, b.order_id, b.order_total
    FROM months m JOIN LATERAL (
        SELECT order_id, arg_max(struct_pack(t := order_total, g := gone, mo := month), synced) AS v
        FROM r WHERE synced < m.month + INTERVAL 1 MONTH GROUP BY order_id
    ) x ON true, LATERAL (SELECT x.order_id, x.v.t AS order_total) b
    WHERE NOT x.v.g AND x.v.mo = m.month
), now_book AS (
    SELECT v.mo AS month, order_id, v.t AS order_total
    FROM (SELECT order_id, arg_max(struct_pack(t := order_total, g := gone, mo := month), synced) AS v FROM r GROUP BY 1)
    WHERE NOT v.g AND v.mo IS NOT NULL
)
SELECT coalesce(c.month, n.month) AS month, count(c.order_id) AS orders_at_close,
       coalesce(sum(c.order_total), 0) AS sales_at_close, count(n.order_id) AS orders_now,
       coalesce(sum(n.order_total), 0) AS sales_now,
       count(*) FILTER (c.order_id IS NULL) AS added_orders, count(*) FILTER (n.order_id IS NULL) AS removed_orders,
       count(*) FILTER (c.order_id IS NOT NULL AND n.order_id IS NOT NULL
                        AND c.order_total IS DISTINCT FROM n.order_total) AS revalued_orders
FROM close_book c FULL JOIN now_book n ON c.month = n.month AND c.order_id = n.order_id
GROUP BY 1
