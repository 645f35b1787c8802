-- Carrier delivery performance per month over the current live order rows (DuckDB).
WITH o AS (
    SELECT order_id, shipping_service,
           created_at AT TIME ZONE 'UTC' AS created_at,
           delivered_at AT TIME ZONE 'UTC' AS delivered_at,
           estimated_delivery_at AT TIME ZONE 'UTC' AS estimated_delivery_at
    FROM shop_orders WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1
)
SELECT lower(trim(shipping_service)) AS carrier,
       date_trunc('month', created_at)::TIMESTAMP AS month,
       count(*)::BIGINT AS delivered_orders,
       (count(*) FILTER (WHERE delivered_at <= estimated_delivery_at))::BIGINT AS on_time_orders,
       (count(*) FILTER (WHERE delivered_at <= estimated_delivery_at)) / count(*) AS on_time_rate,
       avg(CAST(delivered_at AS DATE) - CAST(created_at AS DATE)) AS avg_delivery_days
FROM o WHERE delivered_at IS NOT NULL
GROUP BY 1, 2
