-- Accounts linked transitively through a shared normalised e-mail or phone (DuckDB).
WITH RECURSIVE cur AS (
    SELECT user_id, email, phone_number FROM shop_users
    WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _fivetran_synced DESC) = 1
), tok AS (
    SELECT user_id, 'e:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS token FROM cur
    WHERE lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) <> ''
    UNION
    SELECT user_id, 'p:' || right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10) FROM cur
    WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 10
), edge AS (
    SELECT a.user_id AS u, b.user_id AS v FROM tok a JOIN tok b ON a.token = b.token
), reach(u, v) AS (
    SELECT user_id, user_id FROM cur
    UNION
    SELECT r.u, e.v FROM reach r JOIN edge e ON r.v = e.u
)
SELECT u AS user_id, min(v) AS cluster_id, count(DISTINCT v)::BIGINT AS cluster_size
FROM reach GROUP BY u
