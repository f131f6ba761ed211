SELECT date_trunc('week', message_date)::TIMESTAMP AS week_start, group_id, user_id, count(*) AS messages,
       max(message_date) AS last_message_date
FROM messages WHERE message_date > week_start GROUP BY ALL
