SELECT group_id, user_id, messages, rank() OVER (PARTITION BY group_id ORDER BY messages DESC) AS rank,
       name, last_name, username
FROM (SELECT group_id, user_id, count(*) AS messages
      FROM messages WHERE message_date > TIMESTAMP '2024-01-29' GROUP BY ALL)
LEFT JOIN users_ref USING (user_id)
