SELECT group_id, lang, date_trunc('week', cached_at)::TIMESTAMP AS week_start, count(*) AS messages,
       rank() OVER (PARTITION BY lang ORDER BY count(*) DESC) AS rank, cached_at
FROM (SELECT *, max(message_date) OVER () AS cached_at FROM messages) JOIN chat_groups USING (group_id)
WHERE message_date > week_start AND bot_inside AND (banned_until IS NULL OR banned_until < cached_at)
GROUP BY group_id, lang, cached_at
