SELECT *, rank() OVER (PARTITION BY lang ORDER BY messages DESC) AS rank
FROM (SELECT group_id, count(*) AS messages FROM messages WHERE message_date > TIMESTAMP '2024-01-29' GROUP BY group_id)
JOIN {{listed_groups}} USING (group_id)
