SELECT user_id, update_id, message_date, guessed_lang
FROM {{private_updates}} ANTI JOIN bot_users USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY update_id) = 1 AND command = 'start'
