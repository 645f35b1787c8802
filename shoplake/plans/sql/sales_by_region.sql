-- Sales by country and state of the latest live address row (DuckDB).
WITH o AS (
    SELECT * FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
), a AS (
    SELECT address_id, country, state
    FROM shop_addresses WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _fivetran_synced DESC) = 1
)
SELECT a.country, a.state,
       count(DISTINCT o.order_id)::BIGINT AS order_count,
       count(DISTINCT o.user_id)::BIGINT AS unique_customers,
       sum(o.order_total) AS total_sales
FROM o LEFT JOIN a ON o.address_id = a.address_id
GROUP BY a.country, a.state
