WITH contacts AS (
    SELECT user_id, first(guessed_lang ORDER BY update_id) AS guess,
           first(message_date ORDER BY update_id) AS first_date,
           last(message_date ORDER BY update_id) AS last_date,
           last(sender.language_code ORDER BY update_id) FILTER (sender.language_code IS NOT NULL) AS tag
    FROM {{private_updates}} GROUP BY user_id
)
SELECT user_id, lang, region, coalesce(tag, tg_lang) AS tg_lang, if(guess IS NULL, bot_blocked, false) AS bot_blocked,
       weekly_own_digest, coalesce(last_date, message_date) AS message_date, registered_at
FROM bot_users LEFT JOIN contacts USING (user_id)
UNION ALL
SELECT user_id, guess, guess, tag, false, true, last_date, first_date FROM contacts ANTI JOIN bot_users USING (user_id)
