SELECT * FROM chat_groups WHERE bot_inside AND (banned_until IS NULL OR banned_until < TIMESTAMP '2024-01-31')
