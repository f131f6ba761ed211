SELECT lang, count(*) AS total, count(*) FILTER (bot_inside) AS inside,
       count(*) FILTER (bot_inside AND last_date > TIMESTAMP '2024-01-24') AS active
FROM chat_groups GROUP BY lang
