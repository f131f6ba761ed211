SELECT * FROM {{gated_updates}}
WHERE chat_type = 'group' AND group_id IS NOT NULL AND user_id IS NOT NULL AND group_username IS NOT NULL AND NOT barred
