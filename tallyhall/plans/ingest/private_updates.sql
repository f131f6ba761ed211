SELECT DISTINCT *,
       CASE WHEN split_part(sender.language_code, '-', 1) IN ('it', 'pt') THEN split_part(sender.language_code, '-', 1)
            ELSE 'en' END AS guessed_lang
FROM message_updates
WHERE chat_type = 'private' AND user_id IS NOT NULL
