SELECT user_id, name, last_name, username,
       last_value(tg_lang IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY update_id NULLS FIRST) AS tg_lang,
       message_date
FROM (SELECT * FROM users_ref
      UNION ALL BY NAME
      SELECT user_id, sender.first_name AS name, sender.last_name AS last_name, sender.username AS username,
             sender.language_code AS tg_lang, message_date, update_id
      FROM {{admitted_updates}})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_id DESC NULLS LAST) = 1
