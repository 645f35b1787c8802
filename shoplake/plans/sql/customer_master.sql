-- One record per person, accounts linked by e-mail or phone (DuckDB).
WITH RECURSIVE cur AS (
    SELECT * FROM shop_users WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _fivetran_synced DESC) = 1
), tok AS (
    SELECT user_id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS token FROM cur
    WHERE lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> ''
    UNION
    SELECT user_id, 'p:' || right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10) FROM cur
    WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 10
), reach(u, v) AS (
    SELECT user_id, user_id FROM cur
    UNION
    SELECT r.u, b.user_id FROM reach r JOIN tok a ON r.v = a.user_id JOIN tok b ON a.token = b.token
), person AS (
    SELECT u AS user_id, min(v) AS person_id FROM reach GROUP BY u
), o AS (
    SELECT user_id, order_total, created_at AT TIME ZONE 'UTC' AS created_at FROM shop_orders
    WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1
), contact AS (
    SELECT person_id, count(*) AS accounts,
           first(email ORDER BY updated_at DESC NULLS LAST, user_id) FILTER (regexp_matches(email, '\S')) AS email,
           first(first_name ORDER BY updated_at DESC NULLS LAST, user_id) FILTER (regexp_matches(first_name, '\S')) AS first_name,
           first(last_name ORDER BY updated_at DESC NULLS LAST, user_id) FILTER (regexp_matches(last_name, '\S')) AS last_name,
           first(phone_number ORDER BY updated_at DESC NULLS LAST, user_id) FILTER (regexp_matches(phone_number, '\S')) AS phone_number,
           min(created_at) AT TIME ZONE 'UTC' AS customer_since
    FROM cur JOIN person USING (user_id) GROUP BY person_id
), bought AS (
    SELECT person_id, count(*) AS orders, sum(order_total) AS spent, min(created_at) AS first_at, max(created_at) AS last_at
    FROM o JOIN person USING (user_id) GROUP BY person_id
)
SELECT c.*, coalesce(orders, 0)::BIGINT AS total_orders, spent AS lifetime_value, first_at AS first_purchase_date,
       last_at AS last_purchase_date
FROM contact c LEFT JOIN bought USING (person_id)
