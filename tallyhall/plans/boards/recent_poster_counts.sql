SELECT group_id, user_id, count(*) AS messages FROM messages WHERE message_date > TIMESTAMP '2024-01-24' GROUP BY ALL
