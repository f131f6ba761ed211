WITH periods AS (
    SELECT group_id, g.lang, period = 'new' AS is_new, coalesce(max(average), 0) AS average,
           coalesce(max(value) FILTER (measure = 'messages'), 0) AS messages,
           coalesce(max(rank) FILTER (measure = 'messages'), 0) AS messages_rank,
           coalesce(max(value) FILTER (measure = 'members'), 0) AS members,
           coalesce(max(rank) FILTER (measure = 'members'), 0) AS members_rank,
           coalesce(max(value) FILTER (measure = 'active'), 0) AS active,
           coalesce(max(rank) FILTER (measure = 'active'), 0) AS active_rank,
           coalesce(max(value) FILTER (measure = 'votes'), 0) AS votes,
           coalesce(max(rank) FILTER (measure = 'votes'), 0) AS votes_rank
    FROM (SELECT group_id, lang, unnest(['old', 'new']) AS period FROM chat_groups WHERE weekly_digest AND bot_inside) g
    LEFT JOIN {{digest_standings}} USING (group_id, period)
    GROUP BY group_id, g.lang, period
)
SELECT group_id, o.lang,
       o.messages AS messages_old, n.messages AS messages_new, n.messages - o.messages AS messages_diff,
       round(10000 * messages_diff / nullif(o.messages, 0))::BIGINT / 100 AS messages_pct,
       o.messages_rank AS messages_rank_old, n.messages_rank AS messages_rank_new,
       o.members AS members_old, n.members AS members_new, n.members - o.members AS members_diff,
       round(10000 * members_diff / nullif(o.members, 0))::BIGINT / 100 AS members_pct,
       o.members_rank AS members_rank_old, n.members_rank AS members_rank_new,
       o.active AS active_old, n.active AS active_new, n.active - o.active AS active_diff,
       round(10000 * active_diff / nullif(o.active, 0))::BIGINT / 100 AS active_pct,
       o.active_rank AS active_rank_old, n.active_rank AS active_rank_new,
       o.votes AS votes_old, n.votes AS votes_new, o.average AS average_old, n.average AS average_new,
       o.votes_rank AS votes_rank_old, n.votes_rank AS votes_rank_new
FROM periods o JOIN periods n USING (group_id)
WHERE n.is_new AND NOT o.is_new
