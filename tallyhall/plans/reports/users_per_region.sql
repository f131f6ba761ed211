SELECT region, count(*) AS total, count(*) FILTER (NOT bot_blocked) AS not_blocked,
       count(*) FILTER (NOT bot_blocked AND message_date > TIMESTAMP '2024-01-24') AS active
FROM bot_users GROUP BY region
