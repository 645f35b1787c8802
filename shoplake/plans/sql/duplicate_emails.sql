-- Mailboxes shared by several current user accounts (DuckDB).
WITH cur AS (
    SELECT user_id, email FROM shop_users WHERE NOT coalesce(_fivetran_deleted, false)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _fivetran_synced DESC) = 1
), n AS (
    SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalized FROM cur
)
SELECT email_normalized, count(DISTINCT user_id)::BIGINT AS user_count,
       list_sort(list(DISTINCT user_id)) AS user_ids
FROM n WHERE email_normalized IS NOT NULL AND email_normalized <> ''
GROUP BY email_normalized HAVING count(DISTINCT user_id) >= 2
