SELECT user_id, count(*) AS messages, (rank() OVER (ORDER BY count(*) DESC) - 1) / count(*) OVER () AS share_ahead
FROM messages WHERE message_date > TIMESTAMP '2024-01-24' GROUP BY user_id
