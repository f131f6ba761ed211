SELECT DISTINCT update_id, group_id, msg_id, user_id, message_date FROM message_updates
WHERE chat_type = 'group' AND command IS NULL
  AND group_id IS NOT NULL AND group_username IS NOT NULL AND user_id IS NOT NULL
