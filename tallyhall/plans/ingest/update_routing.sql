SELECT update_id, group_id, user_id,
       CASE WHEN chat_type NOT IN ('group', 'private') THEN 'ignored'
            WHEN user_id IS NULL OR (chat_type = 'group' AND group_id IS NULL) THEN 'invalid'
            WHEN chat_type = 'group' AND group_username IS NULL THEN 'not_public'
            WHEN chat_type = 'group' AND barred THEN 'banned'
            WHEN chat_type = 'group' AND command IS NOT NULL THEN 'group_command'
            WHEN chat_type = 'group' THEN 'group_message'
            WHEN reply_user_id = 900001 AND starts_with(reply_text, chr(65279)) THEN 'feedback'
            WHEN user_id = 100001 AND forward_user_id IS NOT NULL AND reply_user_id IN (900001, 100001)
                THEN 'feedback_reply'
            WHEN command IS NOT NULL THEN 'private_command'
            ELSE 'private_message' END AS route
FROM {{gated_updates}}
