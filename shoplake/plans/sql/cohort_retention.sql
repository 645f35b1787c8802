-- Monthly first-order cohorts and their activity by month offset (DuckDB).
WITH o AS (
    SELECT user_id, date_trunc('month', created_at AT TIME ZONE 'UTC') AS month
    FROM shop_orders
    WHERE NOT coalesce(_fivetran_deleted, false) AND user_id IS NOT NULL AND created_at IS NOT NULL
), c AS (
    SELECT user_id, min(month) AS cohort_month FROM o GROUP BY user_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month
), act AS (
    SELECT c.cohort_month,
           CAST(date_diff('month', c.cohort_month, o.month) AS INTEGER) AS month_offset,
           count(DISTINCT o.user_id) AS active_users
    FROM o JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT act.cohort_month::TIMESTAMP AS cohort_month, month_offset, cohort_size::BIGINT AS cohort_size,
       active_users::BIGINT AS active_users, active_users / cohort_size AS retention_rate
FROM act JOIN sizes USING (cohort_month)
