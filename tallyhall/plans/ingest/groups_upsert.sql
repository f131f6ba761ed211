WITH seen AS (
    SELECT group_id,
           first(message_date ORDER BY update_id) FILTER (served) AS first_date,
           last(message_date ORDER BY update_id) FILTER (served) AS last_date,
           last(served ORDER BY update_id) AS inside
    FROM (SELECT *, group_username IS NOT NULL AND NOT barred AS served FROM {{gated_updates}})
    WHERE chat_type = 'group' AND group_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY group_id
)
SELECT g.* REPLACE (coalesce(s.inside, g.bot_inside) AS bot_inside, coalesce(s.last_date, g.last_date) AS last_date)
FROM chat_groups g LEFT JOIN seen s USING (group_id)
UNION ALL BY NAME
SELECT group_id, false AS nsfw, true AS weekly_digest, first_date AS joined_the_bot, inside AS bot_inside, last_date
FROM seen ANTI JOIN chat_groups USING (group_id)
WHERE first_date IS NOT NULL
