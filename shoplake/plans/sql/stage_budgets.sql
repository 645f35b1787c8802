-- The budget sheet with an MD5 key of product and month (DuckDB).
SELECT md5(coalesce(product_id, '') || '-' || coalesce(strftime(month, '%Y-%m-%d'), '')) AS budget_id,
       product_id, quantity, month AS monthly_date, _fivetran_synced AT TIME ZONE 'UTC' AS date_load
FROM shop_budget
