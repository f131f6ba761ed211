WITH counts AS {{recent_poster_counts}}, totals AS (
    SELECT user_id, sum(messages)::BIGINT AS messages, count(*) AS group_count,
           row_number() OVER (ORDER BY sum(messages) DESC, count(*) DESC, user_id DESC) AS world_rank
    FROM counts GROUP BY user_id
), places AS (
    SELECT user_id, group_id, messages AS group_messages,
           rank() OVER (PARTITION BY group_id ORDER BY messages DESC) AS group_rank
    FROM counts
)
SELECT user_id, group_id, lang, name, messages, group_count, world_rank, title, g.username, group_messages, group_rank
FROM totals JOIN places USING (user_id) JOIN bot_users USING (user_id)
LEFT JOIN users_ref USING (user_id) LEFT JOIN groups_ref g USING (group_id)
WHERE weekly_own_digest AND NOT bot_blocked
