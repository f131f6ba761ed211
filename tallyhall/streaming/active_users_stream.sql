SELECT group_id, window_start, count(*) AS messages, count(DISTINCT user_id) AS active_users
FROM (SELECT *, (message_date::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM messages)
GROUP BY group_id, window_start
