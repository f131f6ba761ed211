WITH pressed AS (
    SELECT DISTINCT *, regexp_extract(payload, '^set_(private_lang_|private_region:|weekly_own_digest:)') AS button,
           substr(payload, length(button) + 1) AS choice
    FROM button_presses
), chosen AS (
    SELECT user_id, count(*) AS presses,
           last(choice ORDER BY update_id) FILTER (button = 'set_private_lang_') AS lang,
           last(choice ORDER BY update_id) FILTER (button = 'set_private_region:') AS region,
           last(choice = 'true' ORDER BY update_id) FILTER (button = 'set_weekly_own_digest:') AS weekly_own_digest
    FROM pressed WHERE button != '' GROUP BY user_id
)
SELECT user_id, coalesce(c.lang, u.lang) AS lang, coalesce(c.region, u.region) AS region,
       coalesce(c.weekly_own_digest, u.weekly_own_digest) AS weekly_own_digest, coalesce(presses, 0) AS presses
FROM bot_users u LEFT JOIN chosen c USING (user_id)
